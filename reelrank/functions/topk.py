"""Top-k per group and score ordering helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores are compared after rounding to this many decimals, so that sums
# evaluated in a different order rank the same way.
SCORE_DECIMALS = 9


def score_key(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, SCORE_DECIMALS)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order_cols``, numbered from 1.

    ``row_number() <= k`` with a literal ``k`` lets Spark insert a partial
    window-group limit before the shuffle, so each task forwards at most ``k``
    rows per group.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of each group under ``order_cols``, from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w))


def rank_small(df: DataFrame, order_cols: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of an already bounded result (a top-k or a genre list).

    Only for inputs whose size is fixed by a limit or a small dimension; the
    window has no partition key and runs in one task.
    """
    w = Window.orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w))


def global_top(df: DataFrame, order_cols: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k: ``orderBy().limit()`` (a take-ordered plan), then ranks 1..k."""
    return rank_small(df.orderBy(*order_cols).limit(k), order_cols, rank_col)
