"""Choosing the weights that fuse recommendation sources, by trying them on logged requests."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.topk import rank_small, score_key, top_k_per_group
from reelrank.operators import evaluation, fusion

STEP = 10
TUNED = ("content", "collaborative", "popularity")
COMBINATION = [f"{s}Percent" for s in TUNED]


def combinations(step: int = STEP) -> list[tuple[int, int, int]]:
    """All ways to share out 100 percent in steps."""
    return [(a, b, 100 - a - b) for a in range(0, 101, step) for b in range(0, 101 - a, step)]


def try_weights(candidates: DataFrame, relevant: DataFrame, requests: DataFrame, until: datetime.datetime, top_n: int = 10) -> DataFrame:
    """F1 and hit rate of each combination of weights on requests before ``until`` (tuning) and on later ones (test).

    ``chosen`` marks the combination with the best F1 on tuning requests; test requests have no say in it.  Counted are requests with
    candidates and relevant movies.  Sources are normalised once and the hits marked once; only the short rows of scores are
    repeated for each combination.
    """
    relevant = relevant.select("requestId", "movieId").distinct()
    counts = relevant.groupBy("requestId").agg(F.count(F.lit(1)).cast("double").alias("relevantCount"))
    counted = counts.join(requests.select("requestId", (F.col("requestedAt") < F.lit(until)).alias("tuning")), "requestId")
    scores = fusion.source_scores(fusion.normalize_scores(fusion.merge_candidates(candidates.join(counted, "requestId", "left_semi").repartition("requestId"))))
    scores = scores.join(relevant.withColumn("hit", F.lit(1)), ["requestId", "movieId"], "left")

    every = F.array(*[F.struct(*[F.lit(p).alias(c) for c, p in zip(COMBINATION, parts)]) for parts in combinations()])
    tried = scores.withColumn("tried", F.explode(every)).select("*", "tried.*")
    weights = {s: F.col(f"{s}Percent") / 100.0 for s in TUNED} | {"semantic": fusion.SOURCE_WEIGHTS["semantic"]}
    order = [score_key(fusion.weighted_score(weights)).desc(), F.col("firstSeenSource"), F.col("firstSeenPosition")]
    lists = top_k_per_group(tried, ["requestId", *COMBINATION], order, top_n).groupBy("requestId", *COMBINATION).agg(
        F.count(F.lit(1)).cast("double").alias("size"), F.count("hit").cast("double").alias("hits"))
    _, _, f1, hit_rate = evaluation.list_metrics(F.col("size"), F.col("relevantCount"), F.col("hits"))
    mean = lambda figure, tuning: F.avg(F.when(F.col("tuning") == tuning, figure))
    found = lists.join(counted, "requestId").groupBy(*COMBINATION).agg(
        mean(f1, True).alias("tuningF1"), mean(hit_rate, True).alias("tuningHitRate"), mean(f1, False).alias("testF1"), mean(hit_rate, False).alias("testHitRate"))
    best = [score_key("tuningF1").desc_nulls_last(), F.col("contentPercent").desc(), F.col("collaborativePercent").desc()]
    return rank_small(found, best, "place").withColumn("chosen", (F.col("place") == 1) & F.col("tuningF1").isNotNull()).drop("place")
