"""Comparing blocks finds the same partners as comparing all rows at once, and copies no row."""

import numpy as np

from reelrank.functions.blocks import best_partners
from reelrank.operators import vectors


def _tables(spark):
    # Small whole numbers give many equal scores, within blocks and across them.
    chance = np.random.default_rng(3)
    q, c = (chance.integers(-2, 3, (n, 4)).astype(float) for n in (37, 150))
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(q)], "requestId long, embedding array<double>")
    corpus = spark.createDataFrame([(i, str(i), v.tolist()) for i, v in enumerate(c)], "movieId long, title string, embedding array<double>")
    return q, c, queries, corpus


def test_best_partners_over_many_blocks_equal_brute_force(spark):
    q, c, queries, corpus = _tables(spark)
    found = best_partners(queries, corpus, vectors._block_top_k(5), "requestId bigint, movieId bigint, title string, score double", 5,
                          block_rows=16, stretch_rows=60).collect()
    for i, scores in enumerate(q @ c.T):
        mine = sorted((-r.score, r.movieId) for r in found if r.requestId == i)[:5]
        assert mine == sorted((-s, n) for n, s in enumerate(scores))[:5]


def test_vector_search_copies_no_vector_per_block(spark):
    _, _, queries, corpus = _tables(spark)
    plan = vectors.vector_search(queries, corpus, 5, block_rows=16)._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" in plan and "Generate" not in plan and "Broadcast" not in plan
