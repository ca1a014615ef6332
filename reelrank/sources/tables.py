"""Reading the raw and serving tables of a data folder.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``.  Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters into
the scan of each job that uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw export names and the dataset names the cleaning jobs use for them.
RAW_TABLES = {
    "movies": "movie_catalog",
    "ratings": "movie_ratings",
    "tags": "movie_tags",
    "links": "movie_links",
}

# Columns each raw export must carry.
REQUIRED_COLUMNS = {
    "movies": ["movieId", "title", "genres"],
    "ratings": ["userId", "movieId", "rating", "timestamp"],
    "tags": ["userId", "movieId", "tag", "timestamp"],
    "links": ["movieId", "imdbId", "tmdbId"],
}

# Column types of each raw dataset, for exports that carry none.
RAW_TYPES = {
    "movies": {"movieId": "bigint", "title": "string", "genres": "string"},
    "ratings": {"userId": "bigint", "movieId": "bigint", "rating": "double", "timestamp": "bigint"},
    "tags": {"userId": "bigint", "movieId": "bigint", "tag": "string", "timestamp": "bigint"},
    "links": {"movieId": "bigint", "imdbId": "bigint", "tmdbId": "double"},
}

DATASET_ORDER = ["movies", "ratings", "tags", "links"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from a data folder."""
    return spark.read.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read the raw export of a dataset (movies, ratings, tags or links)."""
    return read_table(spark, folder, RAW_TABLES[dataset])
