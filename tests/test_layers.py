"""CSV exports, a full refresh that replaces the previous one, and lexical vectors."""

import os

import pytest
from pyspark.sql import functions as F

from reelrank.functions.encoders import lexical_vector
from reelrank.plans import batch, pipelines, serving
from reelrank.sources.layers import read_layer

from .helpers import rows_of


def test_second_refresh_replaces_the_first(spark, data_root, tmp_path):
    folder, root = os.path.join(data_root, "sf0.001"), f"{tmp_path}/layers"
    first = rows_of(pipelines.refresh_and_serve(spark, folder, root))
    assert rows_of(pipelines.refresh_and_serve(spark, folder, root)) == first and len(first) == 14
    assert rows_of(read_layer(spark, f"{root}/answers", "recommendations")) == rows_of(serving.hybrid_recommend(spark, folder))
    assert rows_of(read_layer(spark, f"{root}/gold", "user_preferences")) == rows_of(batch.user_preferences(spark, folder))


def test_lexical_vectors_measure_shared_words(spark):
    texts = spark.createDataFrame([(1, "Robots in space"), (2, "space, ROBOTS in!"), (3, "quiet drama"), (4, None), (5, "...")], "id int, text string")
    vectors = {r.id: r.v for r in texts.select("id", lexical_vector(F.col("text")).alias("v")).collect()}
    dot = lambda a, b: sum(x * y for x, y in zip(vectors[a], vectors[b]))
    assert len(vectors[1]) == 384 and dot(1, 2) == pytest.approx(1, abs=1e-5) and dot(1, 3) < 0.5
    assert set(vectors[4]) == set(vectors[5]) == {0.0}


def test_serving_reads_stored_layers_and_leaves_out_seeds(spark, data_root, tmp_path):
    folder, root = os.path.join(data_root, "sf0.001"), f"{tmp_path}/layers"
    with pytest.raises(FileNotFoundError, match="gold/movie_metrics, .*vectors/movie_vectors"):
        pipelines.serve_requests(spark, root, None, None)
    pipelines.refresh_and_serve(spark, folder, root)
    movies = read_layer(spark, f"{root}/gold", "movie_metrics")
    popular = [r.movieId for r in serving.popular_movies(spark, folder).orderBy("rank").collect()]
    rare = movies.where("ratingCount < 10").first().movieId
    title = movies.where(F.col("movieId") == popular[0]).first().title
    queries = spark.read.parquet(f"{folder}/query_vectors.parquet")
    asked = spark.read.parquet(f"{folder}/rec_requests.parquet").where("trim(query) <> '' and title is null").select("requestId", "query").first()
    rows = [(-1, popular[0], "ignored", None), (-2, rare, None, "ignored"), (-3, None, title, "ignored"), (asked.requestId, None, " ", asked.query), (-5, None, None, "")]
    requests = spark.createDataFrame(rows, "requestId long, seedId long, title string, query string")
    found = {}
    for r in pipelines.serve_requests(spark, root, requests, queries).orderBy("requestId", "rank").collect():
        found.setdefault((r.requestId, r.mode), []).append((r.movieId, r.score))
    assert found.keys() == {(-1, "seed"), (-2, "seed"), (-3, "title"), (asked.requestId, "query"), (-5, "popular")}
    # The same movie as a seed by id and by title gives the same list, without it; a movie without neighbours leaves the popular ones.
    assert found[-1, "seed"] == found[-3, "title"] and popular[0] not in dict(found[-1, "seed"])
    assert set(dict(found[-2, "seed"])) == set(dict(found[-5, "popular"])) == set(popular)
    plain = serving.hybrid_recommend(spark, folder).where(F.col("requestId") == asked.requestId).orderBy("rank").collect()
    assert [m for m, _ in found[asked.requestId, "query"]] == [r.movieId for r in plain]
    assert read_layer(spark, f"{root}/answers", "served").count() == sum(map(len, found.values()))
