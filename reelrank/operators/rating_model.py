"""Predicting stars from how a movie and a user depart from the mean.

The model is two tables: each movie's damped departure from the overall mean, and each
user's damped departure from what their movies lead one to expect.  Damping draws
movies and users with few ratings towards zero.  Both tables come from plain
aggregations, so the model grows with movies and users, not with ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.cleaning import MAX_RATING, MIN_RATING
from reelrank.operators.metrics import rating_totals
from reelrank.sources.layers import materialize, read_layer

DAMPING = 5.0


def learn(ratings: DataFrame, root: str, damping: float = DAMPING) -> None:
    """Learn from (userId, movieId, rating) and store the tables ``overall``, ``movies`` and ``users`` under ``root``."""
    spark = ratings.sparkSession
    totals = materialize(rating_totals(ratings), root, "totals")
    overall = materialize(totals.agg((F.sum("ratingSum") / F.sum("ratingCount")).alias("mean")), root, "overall")
    mean, n = overall.select("mean").scalar(), F.col("ratingCount")
    movies = totals.select(
        "movieId", (F.col("ratingSum") / n).alias("movieMean"), ((F.col("ratingSum") - n * mean) / (n + damping)).alias("movieOffset")
    )
    materialize(movies, root, "movies")
    rest = ratings.join(read_layer(spark, root, "movies"), "movieId").select(
        "userId", (F.col("rating") - mean - F.col("movieOffset")).alias("rest")
    )
    users = rest.groupBy("userId").agg((F.sum("rest") / (F.count(F.lit(1)) + damping)).alias("userOffset"))
    materialize(users, root, "users")


def predict(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Add baseline (the movie's mean, else the overall mean) and prediction to rows with userId and movieId.

    Unknown movies and users count as average ones; a model that learned from nothing predicts
    the middle of the scale.
    """
    mean = F.coalesce(read_layer(spark, root, "overall").select("mean").scalar(), F.lit((MIN_RATING + MAX_RATING) / 2))
    expected = mean + F.coalesce("movieOffset", F.lit(0.0)) + F.coalesce("userOffset", F.lit(0.0))
    return (
        rows.join(read_layer(spark, root, "movies"), "movieId", "left")
        .join(read_layer(spark, root, "users"), "userId", "left")
        .select(
            *[rows[c] if c not in ("movieId", "userId") else F.col(c) for c in rows.columns],
            F.coalesce("movieMean", mean).alias("baseline"),
            F.greatest(F.lit(MIN_RATING), F.least(F.lit(MAX_RATING), expected)).alias("prediction"),
        )
    )
