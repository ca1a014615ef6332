"""Taste vectors, patterns of liked movies and intervals of evaluation figures, against plain recomputations."""

import datetime
import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.operators import cleaning, confidence, latent, patterns, rating_model

CUTOFF = int(datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc).timestamp())


@pytest.fixture(scope="module")
def histories():
    """Users who like some of eight movies, often in the same order; several at the same time."""
    chance, users = random.Random(11), {}
    for user in range(150):
        movies = [2**40 + m for m in range(8) if chance.random() < 0.6]
        if chance.random() < 0.3:
            chance.shuffle(movies)
        users[user] = {m: i // chance.choice([1, 1, 2]) for i, m in enumerate(movies)}
    return users


def liked_of(spark, histories):
    return spark.createDataFrame([(u, m, at) for u, found in histories.items() for m, at in found.items()], "userId long, movieId long, likedAt long")


def test_next_movies(spark, histories, tmp_path):
    users = [h for h in histories.values() if h]
    follows = lambda path: sum(all(m in h for m in path) and all(h[a] < h[b] for a, b in zip(path, path[1:])) for h in users)
    support = {path: n for size in range(1, 6) for path in itertools.permutations(range(2**40, 2**40 + 8), size) if (n := follows(path)) >= 10 and 100 * n >= 12 * len(users)}
    expected = {(">".join(map(str, p[:-1])), p[-1], len(p), n, n / support[p[:-1]]) for p, n in support.items() if len(p) > 1}
    assert max(len(p) for p in support) > 2
    assert set(map(tuple, patterns.next_movies(liked_of(spark, histories), str(tmp_path), 10, 12).collect())) == expected


def test_liked_together(spark, histories, tmp_path):
    users = [set(h) for h in histories.values() if h]
    support = {s: n for size in range(1, 9) for s in itertools.combinations(range(2**40, 2**40 + 8), size) if (n := sum(set(s) <= u for u in users)) >= 10 and 100 * n >= 20 * len(users)}
    expected = {}
    for found, n in support.items():
        for movie in found if len(found) > 1 else ():
            others = tuple(m for m in found if m != movie)
            if 2 * n >= support[others]:
                expected[",".join(map(str, others)), movie] = (n, n / support[others], n / support[others] / (support[movie,] / len(users)))
    rules = {(r.antecedent, r.consequentId): tuple(r)[2:] for r in patterns.liked_together(liked_of(spark, histories), str(tmp_path), 10, 20).collect()}
    assert max(k[0].count(",") for k in rules) > 0 and rules.keys() == expected.keys()
    assert all(rules[k] == pytest.approx(expected[k]) for k in rules)


def test_patterns_of_nobody(spark, tmp_path):
    none = liked_of(spark, {1: {5: 1}, 2: {5: 1}})
    assert patterns.next_movies(none, f"{tmp_path}/a").count() == patterns.liked_together(none.where("false"), f"{tmp_path}/b").count() == 0


def test_a_movie_is_liked_from_its_first_good_rating(spark):
    ratings = spark.createDataFrame([(1, 5, 3.5, 1), (1, 5, 4.0, 3), (1, 5, 5.0, 2), (2, 5, 3.5, 1)], "userId long, movieId long, rating double, sourceTimestamp long")
    assert [tuple(r) for r in patterns.liked_movies(ratings).collect()] == [(1, 5, 2)]


def error(predicted, column):
    return predicted.agg(F.sqrt(F.avg((F.col("rating") - F.col(column)) ** 2))).first()[0]


def test_taste_vectors_predict_later_ratings(spark, sf001, tmp_path):
    ratings = cleaning.clean_ratings(spark.read.parquet(f"{sf001}/movie_ratings.parquet"))
    past, later = ratings.where(F.col("sourceTimestamp") < CUTOFF), ratings.where(F.col("sourceTimestamp") >= CUTOFF)
    factors = latent.learn(past, str(tmp_path))
    assert factors.select(F.size("factors")).distinct().count() == 1
    predicted = latent.predict(spark, later, str(tmp_path))
    assert error(predicted, "prediction") <= 0.95 * error(predicted, "baseline")
    assert error(predicted, "prediction") <= 1.001 * error(rating_model.predict(spark, later, str(tmp_path)), "prediction")


def test_taste_vectors_find_what_means_cannot(spark, tmp_path):
    # Half of the users like even movies, the other half odd ones.  Ids are beyond 32 bits.
    chance = random.Random(3)
    rows = [(2**50 + u, 2**40 + m, 4.5 if (u + m) % 2 else 1.5) for u in range(60) for m in range(40) if chance.random() < 0.5]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    latent.learn(ratings, str(tmp_path))
    lists = latent.recommend_unseen(spark, ratings, ratings.select("movieId").distinct(), str(tmp_path), 5).collect()
    seen = {(u, m) for u, m, _ in rows}
    assert len(lists) == 300 and not {(r.userId, r.movieId) for r in lists} & seen
    assert np.mean([(r.userId + r.movieId) % 2 for r in lists]) > 0.95
    predicted = latent.predict(spark, ratings, str(tmp_path))
    assert error(predicted, "prediction") < 0.5 * error(predicted, "baseline")


def test_best_unseen_movies_are_found_without_a_table_of_all_users_and_movies():
    chance, users, movies, k = np.random.default_rng(4), 256, 40_000, 10
    ids, means, vectors = np.arange(movies) * 3, chance.normal(3.5, 0.5, movies), chance.normal(0, 0.2, (movies, 4))
    tastes = chance.normal(0, 1, (users, 4))
    tastes[0] *= 30  # Many movies reach the top of the scale, so ids decide.
    seen = [chance.choice(ids, 50, replace=False).tolist() for _ in range(users)]
    seen[1] = ids[:-3].tolist()
    batch = pa.RecordBatch.from_pydict({"userId": np.arange(users), "factors": pa.array(list(tastes)), "seen": pa.array(seen, pa.list_(pa.int64()))})
    tracemalloc.start()
    found = pa.Table.from_batches(latent._best_unseen(ids, means, vectors, k)(iter([batch]))).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * users * movies / 2
    for user in range(users):
        stars = np.clip(means + vectors @ tastes[user], 0.5, 5.0).round(9)
        stars[np.isin(ids, seen[user])] = -np.inf
        best = [m for m in np.lexsort((ids, -stars))[:k] if stars[m] > 0]
        mine = found[found.userId == user].sort_values(["score", "movieId"], ascending=[False, True])
        assert mine.movieId.tolist() == ids[best].tolist() and np.allclose(mine.score, stars[best])


def test_intervals_equal_those_of_many_resamples(spark):
    chance = np.random.default_rng(2)
    figures = {"wide": chance.random((300, 4)).round(1), "same": np.full((20, 4), 0.3), "few": chance.random((5, 4)).round(2)}
    rows = [(source, *map(float, row)) for source, found in figures.items() for row in found] + [(None, 0.0, 0.0, 0.0, 0.0)]
    table = spark.createDataFrame(rows, "source string, precision double, recall double, f1 double, hitRate double")
    found = {(r.source, r.metric): r for r in confidence.mean_intervals(table).collect()}
    assert len(found) == 12
    for source, values in figures.items():
        means = values[chance.integers(0, len(values), (20_000, len(values)))].mean(axis=1)
        for column, metric in enumerate(confidence.METRICS):
            row, (lower, upper) = found[source, metric], np.quantile(means[:, column], [0.025, 0.975])
            allowed = 0.1 * (upper - lower) + 2 / len(values)
            assert row.requests == len(values) and row.mean == pytest.approx(values[:, column].mean())
            assert abs(row.lower - lower) <= allowed and abs(row.upper - upper) <= allowed and row.lower <= row.upper
    assert found["same", "f1"].lower == found["same", "f1"].upper == 0.3
