"""Raw exports to typed silver tables.

Each cleaner is a pure DataFrame transformation.  Deduplication keeps the
greatest row per key (``max`` over a struct of the other columns), which is
deterministic and runs as a partial (map-side) plus final aggregation, so a
hot key never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.text import trim_spaces

NO_GENRES = "(no genres listed)"
MIN_RATING = 0.5
MAX_RATING = 5.0

# Silver contracts: column names in order with their types.
SILVER_SCHEMAS = {
    "movies": T.StructType(
        [
            T.StructField("movieId", T.LongType(), False),
            T.StructField("title", T.StringType(), False),
            T.StructField("genres", T.StringType(), True),
            T.StructField("releaseYear", T.IntegerType(), True),
        ]
    ),
    "ratings": T.StructType(
        [
            T.StructField("userId", T.LongType(), False),
            T.StructField("movieId", T.LongType(), False),
            T.StructField("rating", T.DoubleType(), False),
            T.StructField("sourceTimestamp", T.LongType(), False),
            T.StructField("ratingTimestamp", T.TimestampType(), False),
        ]
    ),
    "tags": T.StructType(
        [
            T.StructField("userId", T.LongType(), False),
            T.StructField("movieId", T.LongType(), False),
            T.StructField("tag", T.StringType(), False),
            T.StructField("sourceTimestamp", T.LongType(), False),
            T.StructField("tagTimestamp", T.TimestampType(), False),
        ]
    ),
    "links": T.StructType(
        [
            T.StructField("movieId", T.LongType(), False),
            T.StructField("imdbId", T.LongType(), False),
            T.StructField("tmdbId", T.LongType(), True),
        ]
    ),
}

# Keys of the silver tables.
SILVER_KEYS = {
    "movies": ["movieId"],
    "ratings": ["userId", "movieId", "sourceTimestamp"],
    "tags": ["userId", "movieId", "tag", "sourceTimestamp"],
    "links": ["movieId"],
}


def release_year(title):
    """Four digits in parentheses at the very end of the title, else null."""
    digits = F.regexp_extract(title, r"\((\d{4})\)\z", 1)
    return F.when(digits != "", digits.cast("int"))


def clean_movies(raw: DataFrame) -> DataFrame:
    """One row per movie: trimmed title and genres, release year, null for no genres."""
    title = trim_spaces(F.col("title").cast("string"))
    genres = trim_spaces(F.col("genres").cast("string"))
    rows = raw.select(
        F.col("movieId").cast("bigint").alias("movieId"),
        title.alias("title"),
        F.when(genres != NO_GENRES, genres).alias("genres"),
        release_year(title).alias("releaseYear"),
    )
    best = rows.groupBy("movieId").agg(F.max(F.struct("title", "genres", "releaseYear")).alias("m"))
    return best.select("movieId", "m.title", "m.genres", "m.releaseYear")


def valid_rating(c):
    """Ratings inside the star range; null and NaN fail."""
    return c.between(MIN_RATING, MAX_RATING) & ~F.isnan(c)


def typed_ratings(raw: DataFrame) -> DataFrame:
    """Valid raw ratings with typed columns, before deduplication."""
    rating = F.col("rating").cast("double")
    return raw.where(valid_rating(rating)).select(
        F.col("userId").cast("bigint").alias("userId"),
        F.col("movieId").cast("bigint").alias("movieId"),
        rating.alias("rating"),
        F.col("timestamp").cast("bigint").alias("sourceTimestamp"),
    )


def dedupe_ratings(typed: DataFrame) -> DataFrame:
    """One row per (user, movie, second) with the highest rating, plus the event time."""
    return (
        typed.groupBy("userId", "movieId", "sourceTimestamp")
        .agg(F.max("rating").alias("rating"))
        .select(
            "userId",
            "movieId",
            "rating",
            "sourceTimestamp",
            F.timestamp_seconds("sourceTimestamp").alias("ratingTimestamp"),
        )
    )


def clean_ratings(raw: DataFrame, parts: int | None = None) -> DataFrame:
    """Valid stars only, event time as a timestamp, one row per user, movie and second.

    A task that groups ratings by key holds all its keys in memory.  ``parts`` deals them to that many tasks, where Spark's
    setting would make them too large.
    """
    typed = typed_ratings(raw)
    return dedupe_ratings(typed.repartition(parts, *SILVER_KEYS["ratings"]) if parts else typed)


def clean_tags(raw: DataFrame) -> DataFrame:
    """Trimmed, lower-cased, non-empty tags with event time, deduplicated after normalising."""
    tag = F.lower(trim_spaces(F.col("tag").cast("string")))
    rows = raw.select(
        F.col("userId").cast("bigint").alias("userId"),
        F.col("movieId").cast("bigint").alias("movieId"),
        tag.alias("tag"),
        F.col("timestamp").cast("bigint").alias("sourceTimestamp"),
    ).where(F.col("tag").isNotNull() & (F.length("tag") > 0))
    return rows.distinct().withColumn("tagTimestamp", F.timestamp_seconds("sourceTimestamp"))


def clean_links(raw: DataFrame) -> DataFrame:
    """One row per movie with integer external ids; the greatest (imdbId, tmdbId) wins."""
    rows = raw.select(
        F.col("movieId").cast("bigint").alias("movieId"),
        F.col("imdbId").cast("bigint").alias("imdbId"),
        F.col("tmdbId").cast("double").try_cast("bigint").alias("tmdbId"),
    )
    best = rows.groupBy("movieId").agg(F.max(F.struct("imdbId", "tmdbId")).alias("m"))
    return best.select("movieId", "m.imdbId", "m.tmdbId")


CLEANERS = {
    "movies": clean_movies,
    "ratings": clean_ratings,
    "tags": clean_tags,
    "links": clean_links,
}
