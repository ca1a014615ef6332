"""Merging, normalising, fusing and ranking candidate lists of several sources.

Inputs are long candidate tables ``(requestId, source, position, movieId,
score)``.  Every step groups by the request first, so once the candidates
are hash-partitioned by ``requestId`` the whole chain runs without another
shuffle (Spark accepts a partitioning on ``requestId`` for any grouping or
window whose keys include it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.topk import rank_all, score_key

# Sources in tie-break order, and the weight of each in the hybrid score.
SOURCES = ["content", "collaborative", "popularity", "semantic"]
SOURCE_WEIGHTS = {"content": 0.4, "collaborative": 0.4, "popularity": 0.2, "semantic": 0.8}
UNKNOWN_SOURCE_ORDER = len(SOURCES) + 1


def source_order(source):
    expr = F.lit(UNKNOWN_SOURCE_ORDER)
    for i, name in reversed(list(enumerate(SOURCES, start=1))):
        expr = F.when(source == name, F.lit(i)).otherwise(expr)
    return expr


def merge_candidates(cands: DataFrame) -> DataFrame:
    """One score per (request, source, movie): the last occurrence within a source wins.

    Also records the movie's first-seen (source order, position) across all
    sources of the request, the tie-break of the final ranking.
    """
    seen = F.min(F.struct(F.col("sourceOrder").alias("s"), F.col("position").alias("p"))).over(
        Window.partitionBy("requestId", "movieId")
    )
    tagged = cands.withColumn("sourceOrder", source_order(F.col("source"))).withColumn("_seen", seen)
    merged = tagged.groupBy("requestId", "source", "movieId").agg(
        F.max_by("score", "position").alias("score"),
        F.first("_seen").alias("_seen"),
    )
    return merged.select(
        "requestId",
        "source",
        "movieId",
        "score",
        F.col("_seen.s").cast("int").alias("firstSeenSource"),
        F.col("_seen.p").cast("int").alias("firstSeenPosition"),
    )


def normalize_scores(merged: DataFrame) -> DataFrame:
    """Min-max per (request, source); a group whose scores are all equal gets 1.0."""
    w = Window.partitionBy("requestId", "source")
    lo, hi = F.min("score").over(w), F.max("score").over(w)
    flat = score_key(hi) == score_key(lo)
    return merged.withColumn(
        "normalizedScore", F.when(flat, F.lit(1.0)).otherwise((F.col("score") - lo) / (hi - lo))
    )


def source_scores(normalized: DataFrame) -> DataFrame:
    """One row per request and movie: its normalised score in each source (0 where it is missing) and where it was first seen."""
    parts = [F.coalesce(F.max(F.when(F.col("source") == s, F.col("normalizedScore"))), F.lit(0.0)).alias(s) for s in SOURCES]
    wide = normalized.groupBy("requestId", "movieId").agg(*parts, F.min(F.struct("firstSeenSource", "firstSeenPosition")).alias("_seen"))
    return wide.select("requestId", "movieId", *SOURCES, "_seen.*")


def weighted_score(weights: dict):
    """The hybrid score from the columns of ``source_scores``; weights are numbers or columns, added in a fixed order."""
    score = None
    for s in SOURCES:
        term = (F.lit(weights[s]) if isinstance(weights[s], float) else weights[s]) * F.col(s)
        score = term if score is None else score + term
    return score


def fuse_scores(normalized: DataFrame) -> DataFrame:
    """Weighted sum of a movie's normalised scores per source; missing sources add 0.

    Keeps the first-seen tie-break columns alongside the hybrid score.
    """
    return source_scores(normalized).select(
        "requestId", "movieId", weighted_score(SOURCE_WEIGHTS).alias("score"), "firstSeenSource", "firstSeenPosition"
    )


def rank_fused(fused: DataFrame) -> DataFrame:
    """Rank every candidate of a request: score (rounded) descending, then first seen."""
    ranked = rank_all(
        fused,
        ["requestId"],
        [score_key("score").desc(), F.col("firstSeenSource").asc(), F.col("firstSeenPosition").asc()],
    )
    return ranked.select("requestId", "rank", "movieId", "score", F.lit("hybrid").alias("source"))


def rank_candidates(cands: DataFrame) -> DataFrame:
    """Merge, normalise, fuse and rank candidate lists: (requestId, rank, movieId, score, source)."""
    return rank_fused(fuse_scores(normalize_scores(merge_candidates(cands.repartition("requestId")))))
