"""How far the mean of an evaluation figure can be trusted.

A bootstrap draws the lists of a source again and again, with replacement, and looks at how much the means differ.  Here
every list enters each draw a Poisson-distributed number of times, which needs no knowledge of
the other lists: tasks add up all draws in one pass, and only sums are shuffled.  Lists with equal figures are drawn
together, so that the work grows with the number of different results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ("precision", "recall", "f1", "hitRate")
DRAWS = 2000


def mean_intervals(evaluated: DataFrame, metrics: Sequence[str] = METRICS, draws: int = DRAWS, level: float = 0.95) -> DataFrame:
    """An interval around the mean of each metric per source: source, metric, requests, mean, lower, upper.

    ``evaluated`` has one row per list; rows without a source are left out.  The same lists always give the same interval, however they are
    partitioned: the draws of each group of equal lists start from a hash of its figures.
    """
    alike = evaluated.where("source is not null").groupBy("source", *metrics).agg(F.count(F.lit(1)).alias("n"))
    alike = alike.withColumn("seed", F.xxhash64("source", *metrics))
    names = [f"sum_{m}" for m in metrics]

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, rows in batch.groupby("source"):
                total, sums = np.zeros(draws), np.zeros((draws, len(metrics)))
                for seed, n, values in zip(rows["seed"], rows["n"], rows[list(metrics)].to_numpy()):
                    times = np.random.default_rng(seed & (2**63 - 1)).poisson(n, draws)
                    total += times
                    sums += times[:, None] * values
                yield pd.DataFrame({"source": source, "draw": np.arange(draws), "drawn": total, **dict(zip(names, sums.T))})

    fields = ", ".join(f"{n} double" for n in ("drawn", *names))
    sums = alike.mapInPandas(draw, f"source string, draw int, {fields}").groupBy("source", "draw").agg(*[F.sum(c).alias(c) for c in ("drawn", *names)])
    long = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), (F.col(n) / F.col("drawn")).alias("mean")) for m, n in zip(metrics, names)]))
    tails = [(1 - level) / 2, (1 + level) / 2]
    bounds = (sums.where("drawn > 0").select("source", long.alias("m")).select("source", "m.*")
              .groupBy("source", "metric").agg(F.percentile("mean", F.array(*map(F.lit, tails))).alias("bounds")))
    exact = alike.groupBy("source").agg(F.sum("n").alias("requests"), F.array(*[
        F.struct(F.lit(m).alias("metric"), (F.sum(F.col(m) * F.col("n")) / F.sum("n")).alias("mean"), F.min(m).alias("least"), F.max(m).alias("most"))
        for m in metrics]).alias("m")).select("source", "requests", F.explode("m").alias("m")).select("source", "requests", "m.*")
    inside = lambda bound: F.greatest(F.col("least"), F.least(F.col("most"), bound))
    return exact.join(bounds, ["source", "metric"], "left").select(
        "source", "metric", "requests", inside(F.col("mean")).alias("mean"),
        inside(F.coalesce(F.col("bounds")[0], F.col("mean"))).alias("lower"), inside(F.coalesce(F.col("bounds")[1], F.col("mean"))).alias("upper"))
