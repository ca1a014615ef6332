"""Jobs about what users like and when: taste vectors, movies liked in order or together, and activity over time."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.context import job_dir, stable_key
from reelrank.operators import activity, latent, metrics, patterns, popularity
from reelrank.plans.inputs import silver
from reelrank.plans.personal import CUTOFF
from reelrank.sources.layers import materialize


def latent_factors(spark: SparkSession, data_dir: str, cutoff: datetime.datetime = CUTOFF) -> DataFrame:
    """Learn a taste vector for every user and movie from ratings before the cutoff, and store each user's ten best unseen movies.

    Vectors and lists stay in a folder of their own (``factors``, ``recommendations``), one per data folder.
    """
    root = job_dir(spark, "latent_factors", stable_key(data_dir))
    ratings = materialize(silver(spark, data_dir, "ratings"), root, "ratings")
    factors = latent.learn(ratings.where(F.col("sourceTimestamp") < int(cutoff.timestamp())), root)
    eligible = popularity.eligible_movies(metrics.movie_metrics(silver(spark, data_dir, "movies"), ratings))
    latent.recommend_unseen(spark, ratings, eligible, root)
    return factors


def next_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which movie users tend to like after the movies they liked before."""
    return patterns.next_movies(patterns.liked_movies(silver(spark, data_dir, "ratings")), job_dir(spark, "next_movies"))


def liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which movies the same users like, as rules with their strength."""
    return patterns.liked_together(patterns.liked_movies(silver(spark, data_dir, "ratings")), job_dir(spark, "liked_together"))


def activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating activity of every month, year and all time, from stored monthly summaries (``monthly``, one folder per data folder)."""
    summaries = activity.monthly_summaries(silver(spark, data_dir, "movies"), silver(spark, data_dir, "ratings"))
    return activity.activity_history(materialize(summaries, job_dir(spark, "activity", stable_key(data_dir)), "monthly"))
