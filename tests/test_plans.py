"""Plan shape checks: pushdown, pruning, no row-at-a-time Python, bounded top-k."""

from reelrank.plans import batch, serving


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rating_scan_prunes_columns(spark, sf001):
    plan = _plan(batch.user_rating_stats(spark, sf001))
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double,timestamp:bigint>" in plan
    assert "PushedFilters" in plan


def test_no_row_at_a_time_python_in_recommenders(spark, sf001):
    for df in (serving.popular_movies(spark, sf001), serving.tfidf_weights(spark, sf001),
               serving.interaction_matrix(spark, sf001), serving.rank_candidates(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_uses_partial_window_limit(spark, sf001):
    assert "WindowGroupLimit" in _plan(serving.match_partial(spark, sf001))


def test_popular_list_uses_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(serving.popular_movies(spark, sf001))


def _rating_scans(df):
    """How often a plan scans the ratings, its subqueries included."""
    return _plan(df).count("movie_ratings.parquet")


def test_quality_rules_share_one_scan(spark, sf001):
    assert _rating_scans(batch.silver_quality_report(spark, sf001)) == 1


def test_movie_metrics_derive_global_figures_from_the_totals(spark, sf001):
    for job in (batch.movie_metrics_job, batch.item_rating_stats):
        assert _rating_scans(job(spark, sf001)) == 0
