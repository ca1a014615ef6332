"""Eligible movies and the popularity recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import normalize_title
from reelrank.functions.topk import global_top
from reelrank.operators.metrics import MOVIE_COLUMNS

# Votes a movie needs before it can be recommended.
MINIMUM_VOTES = 10
TOP_N = 10


def eligible_movies(metrics: DataFrame, minimum_votes: int = MINIMUM_VOTES) -> DataFrame:
    """Movies with enough votes, plus a lower-cased, whitespace-stripped title."""
    return metrics.where(F.col("ratingCount") >= minimum_votes).select(
        *MOVIE_COLUMNS, normalize_title(F.col("title")).alias("normalizedTitle")
    )


def popular_order():
    """Weighted rating, then popularity, then votes, all descending; then id."""
    return [
        F.col("weightedRating").desc(),
        F.col("popularityScore").desc(),
        F.col("ratingCount").desc(),
        F.col("movieId").asc(),
    ]


def popular_movies(eligible: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Top N eligible movies by weighted rating; the reported score is the popularity."""
    if top_n < 1:
        raise ValueError("top_n must be at least 1")
    ranked = global_top(eligible.select(*MOVIE_COLUMNS), popular_order(), top_n)
    return ranked.select(
        "rank",
        *MOVIE_COLUMNS,
        F.col("popularityScore").alias("score"),
        F.lit("popularity").alias("source"),
    )
