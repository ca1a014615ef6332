"""Joins that stay balanced when one key produces a large share of the output.

A plain shuffle join sends every row of a key to one task, and that task
emits ``left rows x right rows`` pairs for the key.  When one key (a hot
movie, a heavy user, a term found in every document, a common title
length) owns a large share of the rows, its task does most of the work.

``spread_join`` sizes each key by the pairs it will emit.  A key whose
``left x right`` count exceeds ``pair_budget`` becomes a grid: the rows of
each side are dealt to stretches, and each cell of the grid joins one
stretch of the narrow side with one of the wide side.  A row is copied once
for every stretch of the *other* side, so that a key with N rows on both sides
costs copies in proportion to N * N / sqrt(budget), and no cell exceeds the
budget by much however large N grows.  Cold keys keep a single cell and are
not copied.  The per-key counts are two small aggregations.

Spark estimates exploded rows (grams of titles, copies for stretches) by the
size of the small table they come from and would gather them on the driver to
broadcast them.  Only the few keys that are split are broadcast here; the rows
themselves are always shuffled.

The joined inputs are small in bytes but expand into many pairs, so
adaptive execution would coalesce them into a few partitions by size.
Both sides are therefore hash-partitioned on ``(keys, cell)`` into an
explicit number of partitions (at least two per core of the cluster),
which the join reuses and adaptive execution leaves as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = "_cell"
_NARROW = "_narrow_parts"
_WIDE = "_wide_parts"


def key_grid(narrow: DataFrame, wide: DataFrame, keys: Sequence[str], pair_budget: int) -> DataFrame:
    """Stretches of both sides per key, such that a cell holds about ``pair_budget`` pairs at most."""
    n_narrow = narrow.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nl"))
    n_wide = wide.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nw"))
    pairs = F.col("_nl").cast("double") * F.col("_nw").cast("double")
    narrow_parts = F.when(pairs <= pair_budget, 1).otherwise(F.ceil(F.col("_nl") / F.lit(float(pair_budget) ** 0.5)))
    return (
        n_narrow.join(n_wide.hint("merge"), list(keys))
        .withColumn(_NARROW, narrow_parts.cast("bigint"))
        .withColumn(_WIDE, F.ceil(pairs / (F.lit(float(pair_budget)) * F.col(_NARROW))).cast("bigint"))
        .select(*keys, _NARROW, _WIDE)
    )


def _parts(name: str):
    """Stretches of a side; keys that are not split have no row in the grid."""
    return F.coalesce(F.col(name), F.lit(1).cast("bigint"))


def _stretch(columns: Sequence[str], parts: str):
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), _parts(parts))


def _others(parts: str):
    return F.explode(F.sequence(F.lit(0).cast("bigint"), _parts(parts) - 1))


def spread_join(
    narrow: DataFrame,
    wide: DataFrame,
    keys: Sequence[str],
    wide_row_id: Sequence[str],
    pair_budget: int = 500_000,
) -> DataFrame:
    """Inner equi-join of ``narrow`` and ``wide`` on ``keys`` with hot keys split on both sides.

    ``wide_row_id`` names columns that spread the wide side's rows of one key
    over its stretches (for instance the item id); the narrow side's rows are
    spread by all their columns.  The result has the columns of both sides
    (keys once) and no helper columns.
    """
    split = F.broadcast(key_grid(narrow, wide, keys, pair_budget).where(F.col(_NARROW) * F.col(_WIDE) > 1))
    narrow_s = (
        narrow.join(split, list(keys), "left")
        .select(*narrow.columns, _parts(_WIDE).alias(_WIDE), _stretch(narrow.columns, _NARROW).alias("_i"), _others(_WIDE).alias("_j"))
        .select(*narrow.columns, (F.col("_i") * F.col(_WIDE) + F.col("_j")).alias(CELL))
    )
    wide_s = (
        wide.join(split, list(keys), "left")
        .select(*wide.columns, _parts(_WIDE).alias(_WIDE), _stretch(wide_row_id, _WIDE).alias("_j"), _others(_NARROW).alias("_i"))
        .select(*wide.columns, (F.col("_i") * F.col(_WIDE) + F.col("_j")).alias(CELL))
    )
    parts = expansion_partitions(narrow.sparkSession)
    on = list(keys) + [CELL]
    return narrow_s.repartition(parts, *on).join(wide_s.repartition(parts, *on).hint("merge"), on).drop(CELL)


def broadcast_if_small(written: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it has few of them; else the join shuffles both sides.

    Counting a written table reads little more than its footers.  Spark's own limit is far lower, so
    that a join of long texts with a short list of ids would shuffle the texts.
    """
    return F.broadcast(written) if written.count() <= most_rows else written


def expansion_partitions(spark) -> int:
    """Partitions for a join whose output is far larger than its input."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, 2 * spark.sparkContext.defaultParallelism)
