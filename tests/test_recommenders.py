import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import collaborative, content, fusion, vectors
from reelrank.plans import serving


def test_tfidf_and_cosine_worked_example(spark):
    docs = spark.createDataFrame([(1, "toy story toy"), (2, "toy soldiers"), (3, "heat")], "movieId long, text string")
    w = content.tfidf_weights(docs, stop_words=[])
    ids = spark.createDataFrame([(1,)], "seedId long")
    cands = docs.select("movieId")
    nb = {r.movieId: r.score for r in content.content_neighbors(w, ids, cands, k=10).collect()}
    assert round(nb[2], 6) == 0.505824 and nb[3] == 0.0


def test_item_cosine_worked_example(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 2.0), (1, 1, 4.0), (2, 1, 4.0), (1, 2, 5.0), (3, 3, 1.0)], "userId long, movieId long, rating double"
    )
    eligible = spark.createDataFrame([(1,), (2,), (3,)], "movieId long")
    vec = collaborative.item_vectors(collaborative.interaction_matrix(ratings, eligible))
    ids = spark.createDataFrame([(1,)], "seedId long")
    out = [(r.movieId, round(r.score, 6)) for r in collaborative.item_neighbors(vec, ids, eligible, 10).orderBy("rank").collect()]
    assert out == [(2, 0.6), (3, 0.0)]


def test_item_neighbors_match_dense_numpy(spark, sf001):
    inputs = serving.recommender_inputs(spark, sf001)
    matrix = inputs.item_vectors.toPandas()
    ids = sorted(inputs.eligible.select("movieId").toPandas().movieId)
    users = sorted(matrix.userId.unique())
    pos_m, pos_u = {m: i for i, m in enumerate(ids)}, {u: i for i, u in enumerate(users)}
    dense = np.zeros((len(ids), len(users)))
    for r in matrix.itertuples():
        dense[pos_m[r.movieId], pos_u[r.userId]] = r.w
    sims = dense @ dense.T
    got = serving.item_neighbors_all(spark, sf001).toPandas()
    for seed in ids[:25]:
        row = sims[pos_m[seed]]
        order = sorted((m for m in ids if m != seed), key=lambda m: (-round(row[pos_m[m]], 9), m))[:10]
        mine = got[got.movieId == seed].sort_values("rank")
        assert list(mine.neighborId) == order
        assert np.allclose(mine.score, [row[pos_m[m]] for m in order])


def test_query_genre_aliases(spark):
    req = spark.createDataFrame(
        [(1, "hilarious cartoon with talking kettles, funny and animated"), (2, "a comedy that turns romantic"),
         (3, "science fiction adventure on a comet"), (4, "thriller about a crime at sea"),
         (5, "something with lighthouses"), (6, "rewarding stories"), (7, None)],
        "requestId long, query string",
    )
    out = {r.requestId: r.genres for r in vectors.query_genres(req).collect()}
    assert {"Animation", "Comedy"} <= set(out[1])
    assert out[2] == ["Comedy", "Romance"] and out[3] == ["Adventure", "Sci-Fi"]
    assert out[4] == ["Crime", "Thriller"] and out[5] == [] and out[6] == ["War"] and 7 not in out


def test_semantic_rerank_score(spark):
    cands = spark.createDataFrame([(1, 1, 10, 0.8)], "requestId long, rank int, movieId long, score double")
    wanted = spark.createDataFrame([(1, ["Animation", "Comedy"])], "requestId long, genres array<string>")
    m = spark.createDataFrame(
        [(10, "X", None, " Comedy |", 20, 3.0, 3.0, 0.5)],
        "movieId long, title string, releaseYear int, genres string, ratingCount long, averageRating double, "
        "weightedRating double, popularityScore double",
    )
    assert round(vectors.semantic_rerank(cands, wanted, m, 30).first().score, 6) == 0.725


def test_vector_search_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(7)
    q = rng.normal(size=(37, 8)); c = rng.normal(size=(53, 8))
    c[5] = 0.0  # a zero vector scores 0
    qn = q / np.linalg.norm(q, axis=1, keepdims=True)
    norms = np.linalg.norm(c, axis=1, keepdims=True)
    cn = np.divide(c, norms, out=np.zeros_like(c), where=norms > 0).astype(np.float32)
    qdf = spark.createDataFrame([(i, qn[i].tolist()) for i in range(37)], "requestId long, embedding array<double>")
    cdf = spark.createDataFrame([(j, f"t{j}", cn[j].tolist()) for j in range(53)],
                                "movieId long, title string, embedding array<float>")
    got = vectors.vector_search(qdf, cdf, k=5, block_rows=8).toPandas()
    scores = qn @ cn.astype(np.float64).T
    for i in range(37):
        order = sorted(range(53), key=lambda j: (-round(scores[i, j], 9), j))[:5]
        assert list(got[got.requestId == i].sort_values("rank").movieId) == order


def test_rank_candidates_worked_example(spark):
    rows = [(1, "content", 1, 1, 0.9), (1, "content", 2, 2, 0.5), (1, "content", 3, 3, 0.1),
            (1, "collaborative", 1, 4, 0.8), (1, "collaborative", 2, 2, 0.2), (1, "popularity", 1, 5, 0.7)]
    cands = spark.createDataFrame(rows, "requestId long, source string, position int, movieId long, score double")
    out = [(r.movieId, round(r.score, 6)) for r in fusion.rank_candidates(cands).orderBy("rank").collect()]
    assert out == [(1, 0.4), (4, 0.4), (2, 0.2), (5, 0.2), (3, 0.0)]


def test_normalized_vectors_are_unit_or_zero(spark, sf001):
    out = serving.normalize_vectors(spark, sf001)
    norms = out.select(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)).alias("n")).toPandas().n
    assert ((abs(norms - 1) < 1e-6) | (norms == 0)).all()
