"""Recommendation, matching and evaluation jobs over a folder of tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.context import job_dir, stable_key
from reelrank.functions.encoders import lexical_vector
from reelrank.operators import (
    approximate,
    collaborative,
    confidence,
    content,
    diversity,
    evaluation,
    fusion,
    hybrid,
    matching,
    metrics,
    popularity,
    reports,
    tuning,
    vectors,
)
from reelrank.operators.hybrid import RecommenderInputs
from reelrank.plans.inputs import eligible, features, movie_metrics, requests, silver
from reelrank.sources.layers import materialize, read_layer, write_layer
from reelrank.sources.tables import read_table

TOP_N = 10
# Requests before this time choose the fusion weights; later ones test the choice.
TUNED_UNTIL = datetime.datetime(2024, 10, 1, tzinfo=datetime.timezone.utc)


def recommender_inputs(spark: SparkSession, data_dir: str, stop_words=None) -> RecommenderInputs:
    """Model tables for the recommenders, built from the raw tables on first use.

    Movie metrics, TF-IDF weights, unit co-rating vectors and the vector
    table are each written once to a fresh folder under the shared
    checkpoint folder and read back, so recommender plans start from
    compact scans (with statistics, pruning and pushdown) instead of
    re-deriving the gold tables in each branch, and a lost executor
    recomputes from those files rather than from the raw exports.
    """
    root = job_dir(spark, "model")
    written: dict[str, DataFrame] = {}

    def table():
        if "metrics" not in written:
            written["metrics"] = materialize(movie_metrics(spark, data_dir), root, "movie_metrics")
        return written["metrics"]

    return model_inputs(
        root,
        metrics=table,
        features=lambda: metrics.recommendation_features(table(), silver(spark, data_dir, "tags")),
        ratings=lambda: silver(spark, data_dir, "ratings"),
        store=lambda: materialize(vectors.vector_store(read_table(spark, data_dir, "movie_vectors"), table()), root, "vector_store"),
        query_vectors=lambda: read_table(spark, data_dir, "query_vectors"),
        stop_words=stop_words,
    )


def stored_inputs(spark: SparkSession, root: str, query_vectors: DataFrame, stop_words=None) -> RecommenderInputs:
    """Model tables from the silver, gold and vector layers that a refresh stored under ``root``."""
    return model_inputs(
        job_dir(spark, "model"),
        metrics=lambda: read_layer(spark, f"{root}/gold", "movie_metrics"),
        features=lambda: read_layer(spark, f"{root}/gold", "recommendation_features"),
        ratings=lambda: read_layer(spark, f"{root}/silver", "ratings"),
        store=lambda: read_layer(spark, f"{root}/vectors", "movie_vectors"),
        query_vectors=query_vectors,
        stop_words=stop_words,
    )


def model_inputs(work_dir: str, metrics, features, ratings, store, query_vectors, stop_words=None) -> RecommenderInputs:
    """Derive weights and co-rating vectors from functions that give the tables; both are written to ``work_dir``."""

    def eligible_now():
        return popularity.eligible_movies(metrics())

    def weights():
        docs = content.content_documents(features(), eligible_now())
        return materialize(content.tfidf_weights(docs, stop_words), work_dir, "tfidf_weights")

    def item_vectors():
        matrix = collaborative.interaction_matrix(ratings(), eligible_now())
        return materialize(collaborative.item_vectors(matrix), work_dir, "item_vectors")

    return RecommenderInputs(
        metrics=metrics, eligible=eligible_now, weights=weights, item_vectors=item_vectors, store=store, query_vectors=query_vectors
    )


# -- popularity and seeds ---------------------------------------------------------

def eligible_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligible(spark, data_dir)


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.popular_movies(eligible(spark, data_dir), TOP_N)


def resolve_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.resolve_seed(matching.typed_titles(requests(spark, data_dir)), eligible(spark, data_dir))


# -- content-based ------------------------------------------------------------------

def tfidf_weights(spark: SparkSession, data_dir: str, stop_words=None) -> DataFrame:
    elig = eligible(spark, data_dir)
    return content.tfidf_weights(content.content_documents(features(spark, data_dir), elig), stop_words)


def _seed_recs(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    inputs = recommender_inputs(spark, data_dir)
    seeds = hybrid.title_seeds(inputs, requests(spark, data_dir))
    ranked = hybrid.seed_neighbors(inputs, seeds, source, TOP_N)
    return hybrid.attach_movies(ranked, inputs.metrics, source)


def content_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _seed_recs(spark, data_dir, "content")


def content_neighbors_all(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = recommender_inputs(spark, data_dir)
    ids = inputs.eligible.select(F.col("movieId").alias("seedId"))
    nb = content.content_neighbors(inputs.weights, ids, inputs.eligible.select("movieId"), TOP_N)
    return nb.select(F.col("seedId").alias("movieId"), "rank", F.col("movieId").alias("neighborId"), "score")


# -- collaborative ------------------------------------------------------------------

def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return collaborative.interaction_matrix(silver(spark, data_dir, "ratings"), eligible(spark, data_dir))


def collaborative_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _seed_recs(spark, data_dir, "collaborative")


def item_neighbors_all(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = recommender_inputs(spark, data_dir)
    ids = inputs.eligible.select(F.col("movieId").alias("seedId"))
    nb = collaborative.item_neighbors(inputs.item_vectors, ids, inputs.eligible.select("movieId"), TOP_N)
    return nb.select(F.col("seedId").alias("movieId"), "rank", F.col("movieId").alias("neighborId"), "score")


def approx_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-rating neighbours whose candidates leave out most pairs of heavy users, scored exactly."""
    inputs = recommender_inputs(spark, data_dir)
    ids = inputs.eligible.select(F.col("movieId").alias("seedId"))
    nb = approximate.pruned_neighbors(inputs.item_vectors, "userId", ids, inputs.eligible.select("movieId"), TOP_N)
    return nb.select(F.col("seedId").alias("movieId"), "rank", F.col("movieId").alias("neighborId"), "score")


def approx_content_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content neighbours with near-universal terms left out of candidate generation, scored exactly."""
    inputs = recommender_inputs(spark, data_dir)
    ids = inputs.eligible.select(F.col("movieId").alias("seedId"))
    unit = inputs.weights.select("movieId", "term", F.col("weight").alias("w"))
    nb = approximate.approx_neighbors(unit, "term", ids, inputs.eligible.select("movieId"), TOP_N)
    return nb.select(F.col("seedId").alias("movieId"), "rank", F.col("movieId").alias("neighborId"), "score")


def related_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """A "more like this" list for every eligible movie, from content, co-ratings and popularity."""
    return hybrid.related_movies(recommender_inputs(spark, data_dir), TOP_N)


# -- vectors and semantic search -------------------------------------------------------

def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.normalize_vectors(read_table(spark, data_dir, "movie_vectors"))


def vector_search(spark: SparkSession, data_dir: str, top_k: int = TOP_N) -> DataFrame:
    inputs = recommender_inputs(spark, data_dir)
    queries = vectors.unit_queries(requests(spark, data_dir), inputs.query_vectors)
    return vectors.vector_search(queries, inputs.store.select("movieId", "title", "embedding"), top_k)


def approx_vector_search(spark: SparkSession, data_dir: str, top_k: int = TOP_N) -> DataFrame:
    """Vector search over 8-bit quantised vectors with an exactly rescored shortlist."""
    inputs = recommender_inputs(spark, data_dir)
    queries = vectors.unit_queries(requests(spark, data_dir), inputs.query_vectors)
    return approximate.quantized_vector_search(queries, inputs.store.select("movieId", "title", "embedding"), top_k)


def query_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.query_genres(requests(spark, data_dir))


def semantic_recommend(spark: SparkSession, data_dir: str, top_k: int = 30) -> DataFrame:
    inputs = recommender_inputs(spark, data_dir)
    return hybrid.semantic_for(inputs, requests(spark, data_dir), top_k)


def embed_movie_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A lexical hashing vector of every movie's embedding text."""
    texts = metrics.embedding_text(movie_metrics(spark, data_dir))
    return texts.select("movieId", lexical_vector(F.col("combinedText")).alias("embedding"))


def embed_query_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A lexical hashing vector of every non-blank request query, comparable with those of the movies."""
    texts = vectors.query_texts(requests(spark, data_dir))
    return texts.select("requestId", lexical_vector(F.col("query")).alias("embedding"))


# -- fusion on logged candidates ------------------------------------------------------

def _logged_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    served = read_table(spark, data_dir, "served_recs")
    return served.where(F.col("score").isNotNull()).select(*hybrid.CANDIDATE_COLUMNS)


def merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fusion.merge_candidates(_logged_candidates(spark, data_dir))


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    norm = fusion.normalize_scores(fusion.merge_candidates(_logged_candidates(spark, data_dir)))
    return norm.select("requestId", "source", "movieId", "normalizedScore")


def fuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = fusion.merge_candidates(_logged_candidates(spark, data_dir))
    return fusion.fuse_scores(fusion.normalize_scores(merged)).select("requestId", "movieId", "score")


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fusion.rank_candidates(_logged_candidates(spark, data_dir))


def diverse_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's ranked candidates as a list of ten that are relevant but not all alike."""
    store = vectors.vector_store(read_table(spark, data_dir, "movie_vectors"), movie_metrics(spark, data_dir))
    return diversity.diverse_lists(rank_candidates(spark, data_dir), store)


# -- hybrid -------------------------------------------------------------------------

def hybrid_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    return hybrid.hybrid_recommend(recommender_inputs(spark, data_dir), requests(spark, data_dir), TOP_N)


def query_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    return hybrid.query_recommend(recommender_inputs(spark, data_dir), requests(spark, data_dir), TOP_N)


def recommend_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return hybrid.recommend_by_title(
        recommender_inputs(spark, data_dir), requests(spark, data_dir), TOP_N, job_dir(spark, "titles")
    )


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recommendation_report(hybrid_recommend(spark, data_dir))


def explanation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.explanation_prompts(query_recommend(spark, data_dir), requests(spark, data_dir))


# -- title matching -------------------------------------------------------------------

def match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.match_exact(matching.typed_titles(requests(spark, data_dir)), eligible(spark, data_dir))


def match_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.match_partial(matching.typed_titles(requests(spark, data_dir)), eligible(spark, data_dir))


def match_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.match_fuzzy(matching.typed_titles(requests(spark, data_dir)), eligible(spark, data_dir))


def resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.resolve_titles(matching.typed_titles(requests(spark, data_dir)), eligible(spark, data_dir))


# -- evaluation -------------------------------------------------------------------------

def offline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.offline_evaluation(
        read_table(spark, data_dir, "served_recs"), read_table(spark, data_dir, "relevant_items")
    )


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.evaluation_summary(offline_evaluation(spark, data_dir))


def evaluation_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean of every evaluation figure per source, with a 95% interval around it."""
    return confidence.mean_intervals(offline_evaluation(spark, data_dir))


def tune_fusion_weights(spark: SparkSession, data_dir: str, until: datetime.datetime = TUNED_UNTIL) -> DataFrame:
    """Try all combinations of source weights on logged requests, and store the best as ``weights``, one folder per data folder."""
    root = job_dir(spark, "fusion_weights", stable_key(data_dir))
    tried = tuning.try_weights(_logged_candidates(spark, data_dir), read_table(spark, data_dir, "relevant_items"), requests(spark, data_dir), until)
    tried = materialize(tried, root, "tried")
    write_layer(tried.where("chosen").select(*tuning.COMBINATION), root, "weights")
    return tried


def hybrid_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = hybrid_recommend(spark, data_dir).select("requestId", "movieId")
    return evaluation.evaluate(recs, read_table(spark, data_dir, "relevant_items"), ["requestId"])
