"""The salted join returns exactly the rows of a plain join, however hot a key is."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.functions import similarity
from reelrank.functions.joins import expansion_partitions, key_grid, spread_join
from reelrank.operators.collaborative import item_neighbors

from .helpers import rows_of


def _skewed(spark):
    # One key holds most rows on both sides, as a hot movie or a heavy user would.
    left = spark.range(300).select((F.when(F.col("id") < 200, 0).otherwise(F.col("id") % 7)).alias("k"),
                                   F.col("id").alias("a"))
    right = spark.range(500).select((F.when(F.col("id") < 400, 0).otherwise(F.col("id") % 5)).alias("k"),
                                    F.col("id").alias("b"))
    return left, right


def test_spread_join_equals_plain_join_under_heavy_salting(spark):
    left, right = _skewed(spark)
    plain = left.join(right, "k").select("k", "a", "b")
    for budget in (1, 50, 10_000_000):
        salted = spread_join(left, right, ["k"], ["b"], pair_budget=budget).select("k", "a", "b")
        assert rows_of(salted) == rows_of(plain)


def test_cells_of_a_hot_key_stay_within_the_pair_budget(spark):
    left, right = _skewed(spark)
    counts = {side: {r.k: r["count"] for r in df.groupBy("k").count().collect()} for side, df in (("l", left), ("r", right))}
    for budget in (10, 1000):
        for row in key_grid(left, right, ["k"], budget).collect():
            pairs, cells = counts["l"][row.k] * counts["r"][row.k], row._narrow_parts * row._wide_parts
            assert pairs / cells <= budget
            assert cells == 1 or pairs > budget


def test_expanding_join_uses_explicit_partitions(spark):
    left, right = _skewed(spark)
    joined = spread_join(left, right, ["k"], ["b"], pair_budget=1000)
    assert joined.rdd.getNumPartitions() == expansion_partitions(spark)


def test_blocks_of_sparse_vectors_multiply_like_dense_ones(monkeypatch):
    import numpy as np
    import pandas as pd

    from reelrank.functions import similarity

    monkeypatch.setattr(similarity, "PRODUCTS", 50)
    chance = np.random.default_rng(1)
    for share in (0.0, 0.1, 2.0):
        monkeypatch.setattr(similarity, "COMMON_SHARE", share)
        sides, dense = [], []
        for n in (17, 23):
            rows = np.where(chance.random((n, 40)) < 0.2, chance.random((n, 40)), 0)
            rows[:, 0] = 0.5
            dense.append(rows)
            sides.append(pd.DataFrame({"keys": [np.flatnonzero(r) * 2**40 for r in rows], "weights": [r[r > 0] for r in rows]}))
        assert np.allclose(similarity.multiply(*sides), dense[0] @ dense[1].T)


def test_rows_of_a_join_are_not_gathered_on_the_driver(spark):
    # Small tables whose rows multiply: Spark takes them for small and would broadcast them.
    left, right = (spark.range(50).select(F.explode(F.sequence(F.lit(1), F.lit(40))).alias("k"), F.col("id").alias(c)) for c in "ab")
    plan = spread_join(left, right, ["k"], ["b"], pair_budget=100)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert sum("SortMergeJoin" in line for line in joins) >= 1
    assert all("LeftOuter, BuildRight" in line for line in joins if "BroadcastHashJoin" in line)


def _sparse(spark, chance, n, keys):
    dense = np.where(chance.random((n, keys)) < 0.3, chance.random((n, keys)), 0)
    rows = [(i, k, float(dense[i, k])) for i in range(n) for k in range(keys) if dense[i, k]]
    return dense, spark.createDataFrame(rows, "movieId long, userId long, w double")


@pytest.mark.parametrize("long_vector", [1 << 18, 12])
def test_neighbours_from_blocks_equal_brute_force_with_and_without_long_vectors(spark, long_vector):
    dense, items = _sparse(spark, np.random.default_rng(5), 60, 40)
    found = similarity.block_neighbors(items, items, "movieId", "userId", 4, block_rows=16, long_vector=long_vector).collect()
    scores = dense @ dense.T
    np.fill_diagonal(scores, 0)
    for i, row in enumerate(scores):
        mine = sorted((-round(r.score, 9), r.movieId) for r in found if r.seedId == i)[:4]
        assert mine == sorted((-round(s, 9), n) for n, s in enumerate(row) if s > 0)[:4]


def test_shortlists_rank_by_rough_weights_and_carry_exact_scores(spark):
    dense, items = _sparse(spark, np.random.default_rng(6), 50, 30)
    marked = items.withColumn("rough", F.when(F.col("userId") < 20, F.col("w")).otherwise(0.0))
    found = similarity.shortlisted_neighbors(marked, marked, "movieId", "userId", 5).collect()
    rough = dense[:, :20] @ dense[:, :20].T
    np.fill_diagonal(rough, 0)
    for i, row in enumerate(rough):
        mine = {r.movieId: r.score for r in found if r.seedId == i}
        assert set(mine) == {n for _, n in sorted((-round(s, 9), n) for n, s in enumerate(row) if s > 0)[:5]}
        assert all(abs(score - dense[i] @ dense[n]) < 1e-12 for n, score in mine.items())


def test_co_rated_movies_are_compared_without_a_join_on_the_user(spark):
    _, items = _sparse(spark, np.random.default_rng(7), 30, 20)
    ids = items.select("movieId").distinct()
    plan = item_neighbors(items, ids.withColumnRenamed("movieId", "seedId"), ids, 3)._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" in plan and not any("Join" in line and "userId" in line for line in plan.splitlines())
