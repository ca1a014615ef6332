"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.context import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """For every vertex of ``edges`` (a, b: bigint) the smallest vertex it can reach: vertex, root.

    Alternates two star steps.  The large step links a vertex's larger neighbours to its smallest
    neighbour, the small step its smaller ones.  Both shrink distances by about half, so few rounds
    are enough, and no vertex gathers its neighbours in memory.  Each round is cut by a reliable checkpoint.
    """
    shared_dir(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct().checkpoint()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        links = small.where("a <> b").distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("root")).unionByName(roots)
