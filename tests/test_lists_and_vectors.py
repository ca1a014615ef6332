"""Diverse lists, compact vectors and activity summaries, against plain recomputations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.operators import activity, cleaning, codes, diversity
from reelrank.plans import pipelines, serving


def test_diverse_lists_equal_a_plain_loop(spark):
    chance = np.random.default_rng(4)
    vectors = {m: chance.standard_normal(4).round(1).tolist() for m in range(25)} | {3: [0.0] * 4, 4: None}
    del vectors[5]
    ranked, expected = [], []
    for request in range(12):
        movies = chance.permutation(25)[: chance.integers(1, 25)].tolist()
        scores = sorted(chance.random(len(movies)).round(1).tolist(), reverse=True)
        rows = [(request, i, m, s) for i, (m, s) in enumerate(zip(movies, scores), 1)]
        ranked += rows
        norm = lambda m: np.linalg.norm(vectors[m]) if vectors.get(m) else 0
        cosine = lambda a, b: float(np.dot(vectors[a], vectors[b]) / norm(a) / norm(b)) if norm(a) and norm(b) else 0.0
        chosen = []
        while rows and len(chosen) < 10:
            like = {m: max((cosine(m, c) for c in chosen), default=0.0) for _, _, m, _ in rows}
            best = min(rows, key=lambda r: (-round(0.7 * r[3] - 0.3 * like[r[2]], 9), r[1]))
            chosen.append(best[2])
            expected.append((request, len(chosen), best[2], best[3], best[1], like[best[2]] if len(chosen) > 1 else None))
            rows.remove(best)
    table = spark.createDataFrame(ranked, "requestId long, rank int, movieId long, score double")
    store = spark.createDataFrame(list(vectors.items()), "movieId long, embedding array<float>")
    found = sorted(map(tuple, diversity.diverse_lists(table, store).collect()))
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    assert [r[5] for r in found] == [r[5] if r[5] is None else pytest.approx(r[5], abs=1e-6) for r in expected]


def test_codes_are_small_and_find_the_right_neighbours(spark, sf001):
    coded = pipelines.compact_vectors(spark, sf001).toPandas().sort_values("movieId")
    vectors = np.stack(coded["decoded"])
    assert coded["code"].map(len).eq(vectors.shape[1] // 2).all() and np.isfinite(vectors).all()
    exact = serving.vector_search(spark, sf001).toPandas()
    queries = spark.read.parquet(f"{sf001}/query_vectors.parquet").toPandas().set_index("requestId")["embedding"]
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    ids, shares = coded["movieId"].to_numpy(), []
    for request, rows in exact.groupby("requestId"):
        first = ids[np.argsort(-(vectors @ np.asarray(queries[request], float)), kind="stable")[:30]]
        shares.append(np.isin(rows["movieId"], first).mean())
    assert np.mean(shares) >= 0.95


def test_codes_of_odd_vectors(spark):
    given = [[0.0] * 5, [1.0, 2.0, 3.0, 4.0, 5.0], [1.0, 2.0, 3.0, 4.0, 5.0], [5.0, 1.0], [None, 1.0, float("nan"), 0.0, 0.0], []]
    table = spark.createDataFrame(list(enumerate(given)), "movieId long, embedding array<float>")
    book = np.stack([codes.learn_points(np.array([[1.0, 2], [3, 4], [5, 0], [0, 1]])) for _ in range(3)])
    rows = {r.movieId: r for r in codes.encode(table, book).collect()}
    assert rows[0].decoded == [0.0] * 5 and rows[1].decoded == given[1] and rows[1].code == rows[2].code
    assert [len(rows[i].decoded) for i in range(6)] == [5, 5, 5, 2, 5, 0] and rows[4].decoded == [0, 1, 0, 0, 0]


def test_activity_of_years_comes_from_months(spark, sf001):
    movies = cleaning.clean_movies(spark.read.parquet(f"{sf001}/movie_catalog.parquet"))
    ratings = cleaning.clean_ratings(spark.read.parquet(f"{sf001}/movie_ratings.parquet"))
    found = {r.period: r for r in activity.activity_history(activity.monthly_summaries(movies, ratings)).collect()}
    rows = ratings.join(movies, "movieId", "left").select("userId", "movieId", "rating", "releaseYear", F.date_format("ratingTimestamp", "yyyy-MM").alias("month")).toPandas()
    periods = pd.concat([rows.assign(period=rows["month"]), rows.assign(period=rows["month"].str[:4]), rows.assign(period="all")])
    assert found.keys() == set(periods["period"])
    for period, part in periods.groupby("period"):
        row, ages = found[period], np.sort((part["month"].str[:4].astype(int) - part["releaseYear"]).dropna().to_numpy())
        assert row.ratingCount == len(part) and row.averageRating == pytest.approx(part["rating"].mean())
        for column, estimate in (("userId", row.distinctUsers), ("movieId", row.distinctMovies)):
            exact = part[column].nunique()
            assert abs(estimate - exact) <= max(2, 0.08 * exact)
        expected = [ages[-(-q * len(ages) // 100) - 1] for q in (50, 90)] if len(ages) else [None, None]
        assert [row.medianAge, row.p90Age] == expected
