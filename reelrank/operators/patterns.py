"""Patterns in what users like: movies liked one after another, and movies liked together.

Both count users with Spark's distributed pattern miners.  A movie that too few users like is in no frequent pattern, so
such movies are dropped first; what is left of a user's history is short even where the user rated a large part of
the catalogue.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.personal import LIKED
from reelrank.sources.layers import materialize

ANY_LENGTH = 2**31 - 1


def liked_movies(ratings: DataFrame, least: float = LIKED) -> DataFrame:
    """(userId, movieId, likedAt): each movie that a user gave at least ``least`` stars, at the first such time."""
    return ratings.where(F.col("rating") >= least).groupBy("userId", "movieId").agg(F.min("sourceTimestamp").alias("likedAt"))


def _frequent_movies(liked: DataFrame, min_users: int, min_percent: int) -> tuple[DataFrame, int, int]:
    """The rows of movies that enough users like, how many users that is, and how many users like anything."""
    users = liked.select("userId").distinct().count()
    needed = max(min_users, -(-min_percent * users // 100))
    often = liked.groupBy("movieId").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed)
    return liked.join(often.select("movieId"), "movieId", "left_semi"), needed, users


def next_movies(liked: DataFrame, root: str, min_users: int = 10, min_percent: int = 5) -> DataFrame:
    """Sequences of movies that many users come to like in this order: path, nextMovieId, length, support, confidence.

    ``liked`` has userId, movieId and likedAt, one row per movie and user.  Other movies may lie between those of a sequence;
    movies liked in the same second have no order.  A sequence counts if at least ``min_users`` users and
    ``min_percent`` percent of all users follow it.  Confidence is the share of those who follow the path that go on to the next
    movie.  The sequences found are stored under ``root``.
    """
    rows, needed, _ = _frequent_movies(liked, min_users, min_percent)
    moments = rows.groupBy("userId", "likedAt").agg(F.collect_list("movieId").alias("movies"))
    histories = moments.groupBy("userId").agg(F.sort_array(F.collect_list(F.struct("likedAt", "movies"))).alias("moments"))
    histories = materialize(histories.select(F.col("moments.movies").alias("sequence")), root, "histories")
    miner = PrefixSpan(minSupport=(needed - 0.5) / max(needed, histories.count()), maxPatternLength=ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(histories).where(F.forall("sequence", lambda moment: F.size(moment) == 1))
    found = materialize(found.select(F.flatten("sequence").alias("movies"), F.col("freq").alias("support")), root, "sequences")
    before = found.select(F.col("movies").alias("before"), F.col("support").alias("followers"))
    longer = found.where(F.size("movies") > 1).withColumn("before", F.slice("movies", 1, F.size("movies") - 1))
    return longer.join(before, "before").select(
        F.array_join(F.col("before").cast("array<string>"), ">").alias("path"), F.element_at("movies", -1).alias("nextMovieId"),
        F.size("movies").alias("length"), "support", (F.col("support") / F.col("followers")).alias("confidence"))


def liked_together(liked: DataFrame, root: str, min_users: int = 10, min_percent: int = 10, min_confidence: float = 0.5) -> DataFrame:
    """Rules "who likes these movies also likes that one": antecedent, consequentId, support, confidence, lift.

    ``liked`` has userId and movieId, one row per movie and user.  A set of movies counts if at least ``min_users`` users
    and ``min_percent`` percent of all users like them all.  Confidence is the share of those who like the antecedent; lift
    compares it with the share of all users.  The sets found are stored under ``root``.
    """
    rows, needed, users = _frequent_movies(liked, min_users, min_percent)
    baskets = materialize(rows.groupBy("userId").agg(F.collect_list("movieId").alias("items")), root, "baskets")
    model = FPGrowth(minSupport=(needed - 0.5) / max(needed, baskets.count()), minConfidence=1.0).fit(baskets)
    sets = materialize(model.freqItemsets.select(F.sort_array("items").alias("movies"), F.col("freq").alias("support")), root, "sets")
    rules = sets.where(F.size("movies") > 1).select("movies", "support", F.explode("movies").alias("consequentId"))
    rules = rules.withColumn("others", F.array_remove("movies", F.col("consequentId")))
    others = sets.select(F.col("movies").alias("others"), F.col("support").alias("n_others"))
    alone = sets.where(F.size("movies") == 1).select(F.col("movies")[0].alias("consequentId"), F.col("support").alias("n_alone"))
    confidence = F.col("support") / F.col("n_others")
    return (rules.join(others, "others").where(F.col("support") >= min_confidence * F.col("n_others")).join(alone, "consequentId")
            .select(F.array_join(F.col("others").cast("array<string>"), ",").alias("antecedent"), "consequentId", "support",
                    confidence.alias("confidence"), (confidence / (F.col("n_alone") / F.lit(users))).alias("lift")))
