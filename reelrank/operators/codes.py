"""Vectors in an eighth of their size: each pair of numbers becomes one byte.

The byte names the nearest of 256 points that were learned for this pair of dimensions.  All vectors share these
points, so that codes alone are enough to compare a query with every movie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.layers import materialize

WIDTH = 2
POINTS = 256
SAMPLE = 8192
ROUNDS = 12


def nearest(values: np.ndarray, points: np.ndarray) -> np.ndarray:
    """For each row the number of the closest point; the first of equals."""
    return np.argmin((points * points).sum(axis=1) - 2 * values @ points.T, axis=1)


def learn_points(values: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """256 points that lie close to the given ones, by repeated averaging.  The first is always zero, so that zero keeps its place."""
    values = np.unique(values, axis=0)
    start = np.random.default_rng(3).choice(len(values), POINTS - 1, replace=len(values) < POINTS - 1)
    points = np.vstack([np.zeros((1, WIDTH)), values[start]])
    for _ in range(rounds):
        closest = nearest(values, points)
        counts = np.bincount(closest, minlength=POINTS)
        means = np.stack([np.bincount(closest, values[:, j], POINTS) for j in range(WIDTH)], axis=1) / np.maximum(counts, 1)[:, None]
        used = counts > 0
        used[0] = False
        points[used] = means[used]
    return points.astype(np.float32)


def _pairs(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors as (row, pair, number), filled up with zeros at the end."""
    rows = np.zeros((len(vectors), -(-size // WIDTH) * WIDTH))
    rows[:, :size] = np.nan_to_num(np.stack([np.asarray(v, dtype=np.float64) for v in vectors]))
    return rows.reshape(len(vectors), -1, WIDTH)


def learn_codebook(vectors: DataFrame, root: str, sample: int = SAMPLE) -> np.ndarray:
    """Learn the points of every pair of dimensions from about ``sample`` vectors, chosen by a hash, and store them as ``codebook``.

    Each pair is learned in a task of its own.  The result has one entry (256 points) per pair.
    """
    spark, total = vectors.sparkSession, vectors.count()
    part = vectors.where(F.pmod(F.xxhash64("embedding"), F.lit(1_000_003)) <= 1_000_003 * min(1.0, sample / max(1, total)))
    size = vectors.agg(F.mode(F.size("embedding"), True)).first()[0] or 1
    rows = part.where(F.size("embedding") == size).select("embedding").toPandas()["embedding"]
    pairs = spark.sparkContext.broadcast(_pairs(rows, size) if len(rows) else np.zeros((1, -(-size // WIDTH), WIDTH)))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"pair": batch["id"], "points": [learn_points(pairs.value[:, i]).ravel() for i in batch["id"]]})

    pairs_of = spark.range(0, pairs.value.shape[1], 1, spark.sparkContext.defaultParallelism)
    book = materialize(pairs_of.mapInPandas(learn, "pair bigint, points array<float>"), root, "codebook")
    return read_codebook(book)


def read_codebook(book: DataFrame) -> np.ndarray:
    return np.stack(book.orderBy("pair").toPandas()["points"].to_numpy()).reshape(-1, POINTS, WIDTH)


def encode(vectors: DataFrame, codebook: np.ndarray) -> DataFrame:
    """movieId, code (one byte for two numbers) and decoded, the vector that the code gives back.

    Equal vectors get equal codes and an all-zero vector decodes to zeros.  Nulls and NaN count as zero.  A vector longer than most starts again with
    the points of the first dimensions.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                pairs = _pairs(rows["embedding"], size)
                points = codebook[np.arange(pairs.shape[1]) % len(codebook)]
                codes = np.stack([nearest(pairs[:, i], points[i]) for i in range(len(points))], axis=1) if len(points) else np.zeros((len(rows), 0), int)
                decoded = points[np.arange(len(points)), codes].reshape(len(rows), -1)[:, :size]
                yield pd.DataFrame({"movieId": rows["movieId"], "code": [c.tobytes() for c in codes.astype(np.uint8)], "decoded": list(decoded)})

    return vectors.select("movieId", "embedding").mapInPandas(run, "movieId bigint, code binary, decoded array<float>")
