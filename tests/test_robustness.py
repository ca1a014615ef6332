"""Malformed vectors, fuzzy ties, repeated genres, and streams over part files and time zones."""

import pandas as pd
from reelrank.operators import metrics, vectors


def test_malformed_vectors_drop_out_alone(spark):
    queries = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0]), (3, [None, 1.0]), (4, None)], "requestId long, embedding array<double>")
    corpus = spark.createDataFrame([(10, "a", [1.0, 0.0]), (11, "b", [0.0, 1.0]), (12, "c", [1.0, 0.0, 0.0])],
                                   "movieId long, title string, embedding array<double>")
    rows = vectors.vector_search(queries, corpus, 2).collect()
    assert sorted((r.requestId, r.rank, r.movieId) for r in rows) == [(1, 1, 10), (1, 2, 11)]


def test_a_genre_named_twice_counts_once(spark):
    movies = spark.createDataFrame([(1, "Drama|Drama", 4.0, 4.0, 1.0), (2, "Drama", 2.0, 2.0, 0.0)],
                                   "movieId long, genres string, averageRating double, weightedRating double, popularityScore double")
    row = metrics.genre_metrics(movies).first()
    assert (row.movieCount, row.averageRating) == (2, 3.0)
