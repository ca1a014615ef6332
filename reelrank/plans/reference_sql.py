"""DuckDB reference SQL by job name, gathered from the modules beside the jobs."""

from __future__ import annotations

from reelrank.plans import batch_sql, serving_sql

REFERENCE_SQL: dict[str, str] = {
    "clean_movies": batch_sql.CLEAN_MOVIES_SQL,
    "clean_ratings": batch_sql.CLEAN_RATINGS_SQL,
    "clean_tags": batch_sql.CLEAN_TAGS_SQL,
    "clean_links": batch_sql.CLEAN_LINKS_SQL,
    "item_rating_stats": batch_sql.ITEM_RATING_STATS_SQL,
    "movie_metrics": batch_sql.MOVIE_METRICS_SQL,
    "eligible_movies": batch_sql.ELIGIBLE_MOVIES_SQL,
    "genre_metrics": batch_sql.GENRE_METRICS_SQL,
    "user_rating_stats": batch_sql.USER_RATING_STATS_SQL,
    "favorite_genre": batch_sql.FAVORITE_GENRE_SQL,
    "user_preferences": batch_sql.USER_PREFERENCES_SQL,
    "tag_rollup": batch_sql.TAG_ROLLUP_SQL,
    "recommendation_features": batch_sql.RECOMMENDATION_FEATURES_SQL,
    "embedding_text": batch_sql.EMBEDDING_TEXT_SQL,
    "popular_movies": batch_sql.POPULAR_MOVIES_SQL,
    "top_rated_report": batch_sql.TOP_RATED_REPORT_SQL,
    "most_rated_report": batch_sql.MOST_RATED_REPORT_SQL,
    "genre_rating_report": batch_sql.GENRE_RATING_REPORT_SQL,
    "user_summary": batch_sql.USER_SUMMARY_SQL,
    "raw_profile": batch_sql.RAW_PROFILE_SQL,
    "check_not_null": batch_sql.CHECK_NOT_NULL_SQL,
    "check_unique_key": batch_sql.CHECK_UNIQUE_KEY_SQL,
    "check_rating_range": batch_sql.CHECK_RATING_RANGE_SQL,
    "check_non_blank": batch_sql.CHECK_NON_BLANK_SQL,
    "check_schema": batch_sql.CHECK_SCHEMA_SQL,
    "silver_quality_report": batch_sql.SILVER_QUALITY_REPORT_SQL,
    "bronze_ingest": batch_sql.BRONZE_INGEST_SQL,
    "silver_etl": batch_sql.SILVER_ETL_SQL,
    "gold_build": batch_sql.GOLD_BUILD_SQL,
    "match_exact": serving_sql.MATCH_EXACT_SQL,
    "match_partial": serving_sql.MATCH_PARTIAL_SQL,
    "resolve_seed": serving_sql.RESOLVE_SEED_SQL,
    "query_genres": serving_sql.QUERY_GENRES_SQL,
    "interaction_matrix": serving_sql.INTERACTION_MATRIX_SQL,
    "tfidf_weights": serving_sql.TFIDF_WEIGHTS_SQL,
    "content_neighbors_all": serving_sql.CONTENT_NEIGHBORS_ALL_SQL,
    "item_neighbors_all": serving_sql.ITEM_NEIGHBORS_ALL_SQL,
    "content_recommend": serving_sql.CONTENT_RECOMMEND_SQL,
    "collaborative_recommend": serving_sql.COLLABORATIVE_RECOMMEND_SQL,
    "normalize_vectors": serving_sql.NORMALIZE_VECTORS_SQL,
    "vector_store_build": serving_sql.VECTOR_STORE_BUILD_SQL,
    "vector_search": serving_sql.VECTOR_SEARCH_SQL,
    "semantic_recommend": serving_sql.SEMANTIC_RECOMMEND_SQL,
    "merge_candidates": serving_sql.MERGE_CANDIDATES_SQL,
    "normalize_scores": serving_sql.NORMALIZE_SCORES_SQL,
    "fuse_scores": serving_sql.FUSE_SCORES_SQL,
    "rank_candidates": serving_sql.RANK_CANDIDATES_SQL,
    "hybrid_recommend": serving_sql.HYBRID_RECOMMEND_SQL,
    "query_recommend": serving_sql.QUERY_RECOMMEND_SQL,
    "recommendation_report": serving_sql.RECOMMENDATION_REPORT_SQL,
    "explanation_prompts": serving_sql.EXPLANATION_PROMPTS_SQL,
    "offline_evaluation": serving_sql.OFFLINE_EVALUATION_SQL,
    "evaluation_summary": serving_sql.EVALUATION_SUMMARY_SQL,
    "hybrid_evaluation": serving_sql.HYBRID_EVALUATION_SQL,
}
