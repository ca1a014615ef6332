"""Lazy silver and gold inputs derived from a folder of raw tables.

Jobs build on these instead of re-reading written layers, so every job can
run on its own from the raw exports; the pipelines in ``plans.pipelines``
write the same tables as layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.context import job_dir
from reelrank.operators import cleaning, metrics, popularity
from reelrank.sources.layers import materialize
from reelrank.sources.tables import read_raw, read_table


# Ratings that one task groups by key; larger tables are dealt to more tasks than the session's setting.
TASK_RATINGS = 500_000


def silver(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    raw = read_raw(spark, data_dir, dataset)
    if dataset == "ratings":
        # The count comes from the file footers.
        parts = -(-raw.count() // TASK_RATINGS)
        return cleaning.clean_ratings(raw, parts if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else None)
    return cleaning.CLEANERS[dataset](raw)


def movie_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.movie_metrics(silver(spark, data_dir, "movies"), silver(spark, data_dir, "ratings"))


def eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible movies over movie metrics written once to a fresh shared folder.

    Matching and seed resolution reference the eligible titles several
    times (salt counts and both sides of a join); reading written metrics
    keeps the ratings aggregation from being recomputed for each reference.
    """
    mm = materialize(movie_metrics(spark, data_dir), job_dir(spark, "metrics"), "movie_metrics")
    return popularity.eligible_movies(mm)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.recommendation_features(movie_metrics(spark, data_dir), silver(spark, data_dir, "tags"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_requests")
