"""Cleaning, quality, gold-table and report jobs over a folder of raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import metrics, quality, reports
from reelrank.plans.inputs import movie_metrics, silver
from reelrank.sources.tables import DATASET_ORDER, read_raw


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# -- profiling and raw checks -------------------------------------------------

def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw dataset and column: type, nulls, and the dataset's row, column and duplicate counts."""
    return _union([quality.profile(read_raw(spark, data_dir, d), d) for d in DATASET_ORDER])


RAW_REQUIRED = {
    "movies": ["movieId", "title"],
    "ratings": ["userId", "movieId", "rating", "timestamp"],
    "tags": ["userId", "movieId", "tag", "timestamp"],
    "links": ["movieId", "imdbId"],
}

RAW_KEYS = {
    "movies": ["movieId"],
    "ratings": ["userId", "movieId", "timestamp"],
    "tags": ["userId", "movieId", "tag", "timestamp"],
    "links": ["movieId"],
}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in each required raw column, flagged when not zero."""
    return _union(
        [quality.not_null_counts(read_raw(spark, data_dir, d), d, RAW_REQUIRED[d]) for d in DATASET_ORDER]
    )


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated key groups of each raw dataset under its silver key."""
    return _union(
        [quality.duplicate_key_counts(read_raw(spark, data_dir, d), d, RAW_KEYS[d]) for d in DATASET_ORDER]
    )


def check_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings outside 0.5 to 5.0 (NaN included) and null ratings."""
    return quality.rating_range(read_raw(spark, data_dir, "ratings"))


def check_non_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw titles and tags that are empty once surrounding spaces are removed."""
    return quality.non_blank_counts(read_raw(spark, data_dir, "movies"), "movies", "title").unionByName(
        quality.non_blank_counts(read_raw(spark, data_dir, "tags"), "tags", "tag")
    )


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned dataset's schema against its silver contract (no data scan)."""
    return _union([quality.check_schema(spark, silver(spark, data_dir, d), d) for d in DATASET_ORDER])


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver rule of the four cleaned datasets with its violation count."""
    return _union([quality.quality_suite(silver(spark, data_dir, d), d) for d in DATASET_ORDER])


# -- cleaning -----------------------------------------------------------------

def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(spark, data_dir, "movies")


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(spark, data_dir, "ratings")


def clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(spark, data_dir, "tags")


def clean_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(spark, data_dir, "links")


# -- gold tables ----------------------------------------------------------------

def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.item_rating_stats(silver(spark, data_dir, "movies"), silver(spark, data_dir, "ratings"))


def movie_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_metrics(spark, data_dir)


def genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.genre_metrics(movie_metrics(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.user_rating_stats(silver(spark, data_dir, "ratings"))


def favorite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.favorite_genre(silver(spark, data_dir, "movies"), silver(spark, data_dir, "ratings"))


def user_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.user_preferences(silver(spark, data_dir, "movies"), silver(spark, data_dir, "ratings"))


def tag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.tag_rollup(silver(spark, data_dir, "tags"))


def recommendation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.recommendation_features(movie_metrics(spark, data_dir), silver(spark, data_dir, "tags"))


def embedding_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.embedding_text(movie_metrics(spark, data_dir))


# -- reports --------------------------------------------------------------------

def top_rated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_rated_report(movie_metrics(spark, data_dir))


def most_rated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_rated_report(movie_metrics(spark, data_dir))


def genre_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genre_rating_report(metrics.genre_metrics(movie_metrics(spark, data_dir)))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_summary(
        metrics.user_preferences(silver(spark, data_dir, "movies"), silver(spark, data_dir, "ratings"))
    )
