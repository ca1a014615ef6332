"""Live user profiles: what each user has rated so far, and whether they still rate.

The state of a user is a few rows of sums: ratings in all and by genre, and the time of the last one.  Every batch of
the rating stream adds rows with what it changes, under its own batch id, so a replayed batch replaces only itself.
Repeated and clashing ratings are settled against the change table before they count.

Users lapse as time passes, without a row of their own.  The clock is the latest rating of anyone; a profile's status
follows from comparing the user's last rating with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.context import job_dir, shared_dir, stable_key
from reelrank.operators import cleaning
from reelrank.operators.metrics import split_genres
from reelrank.sources.tables import RAW_TABLES, read_raw
from reelrank.streaming.ratings import RatingUpsert, raw_stream, run_stream

LAPSED_AFTER_DAYS = 180


class UserProfileUpsert(RatingUpsert):
    """Rating upsert that also keeps sums per user and rewrites the profile table after each batch."""

    def __init__(self, changes_path: str, totals_path: str, movies: DataFrame, profiles_path: str, lapsed_after_days: int = LAPSED_AFTER_DAYS):
        super().__init__(changes_path, totals_path)
        self.genres = movies.where(F.col("genres").isNotNull()).select("movieId", split_genres(F.col("genres")).alias("names"))
        self.profiles_path = profiles_path
        self.lapsed_after_days = lapsed_after_days

    def totals(self, changed: DataFrame) -> DataFrame:
        """What changed ratings add per user (genreName null) and per user and genre."""
        changed = changed.checkpoint()
        before = F.coalesce("before", F.lit(0.0))
        users = changed.groupBy("userId").agg(
            F.count_if(F.col("before").isNull()).alias("ratingCount"), F.sum(F.col("now") - before).alias("ratingSum"),
            F.sum(F.col("now") * F.col("now") - before * before).alias("squareSum"), F.max("sourceTimestamp").alias("lastTimestamp"))
        names = changed.where("before is null").select("userId", "movieId").join(self.genres, "movieId").select("userId", F.explode("names").alias("genreName"))
        return users.unionByName(names.groupBy("userId", "genreName").agg(F.count(F.lit(1)).alias("ratingCount")), allowMissingColumns=True)

    def after_batch(self, spark: SparkSession) -> None:
        profiles(spark.read.parquet(self.totals_path), self.lapsed_after_days).write.mode("overwrite").parquet(self.profiles_path)


def profiles(totals: DataFrame, lapsed_after_days: int = LAPSED_AFTER_DAYS) -> DataFrame:
    """Profiles from what each batch added: one row per user, with the figures of the batch job and a status."""
    latest = totals.agg(F.max("lastTimestamp")).scalar()
    sums = totals.groupBy("userId", "genreName").agg(*[F.sum(c).alias(c) for c in ("ratingCount", "ratingSum", "squareSum")], F.max("lastTimestamp").alias("lastTimestamp"))
    own = lambda column: F.max(F.when(F.col("genreName").isNull(), F.col(column)))
    users = sums.groupBy("userId").agg(
        own("ratingCount").alias("n"), own("ratingSum").alias("s1"), own("squareSum").alias("s2"), own("lastTimestamp").alias("last"),
        F.min(F.when(F.col("genreName").isNotNull(), F.struct(-F.col("ratingCount"), "genreName"))).alias("favorite"))
    n = F.col("n").cast("double")
    return users.select(
        "userId", F.col("n").alias("moviesRated"), F.round(F.col("s1") / n, 3).alias("averageRatingGiven"),
        F.round(F.when(n > 1, (n * F.col("s2") - F.col("s1") * F.col("s1")) / (n * (n - 1))), 3).alias("ratingVariance"),
        F.col("favorite.genreName").alias("favoriteGenre"), F.timestamp_seconds("last").alias("lastRatedAt"),
        F.when(F.col("last") < latest - lapsed_after_days * 86400, "lapsed").otherwise("active").alias("status"))


def stream_profiles(spark: SparkSession, stream: DataFrame, movies: DataFrame, root: str) -> DataFrame:
    """Read everything that the stream has to offer into the profiles under ``root``, and return them."""
    shared_dir(spark)
    run_stream(stream, UserProfileUpsert(f"{root}/rating_changes", f"{root}/user_totals", movies, f"{root}/profiles"), f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/profiles")


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every user's profile current while ratings stream in; the catalogue is static."""
    root = job_dir(spark, "stream_user_profiles", stable_key(data_dir))
    movies = cleaning.clean_movies(read_raw(spark, data_dir, "movies"))
    return stream_profiles(spark, raw_stream(spark, data_dir, RAW_TABLES["ratings"]), movies, root)
