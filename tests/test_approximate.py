"""Approximate searches: recall against the exact jobs, and exact scores for what they return."""

import pytest
from reelrank.plans import serving

CASES = [
    ("approx_item_neighbors", "item_neighbors_all", "movieId", "neighborId", 0.90, True),
    ("approx_content_neighbors", "content_neighbors_all", "movieId", "neighborId", 0.90, True),
    ("approx_vector_search", "vector_search", "requestId", "movieId", 0.95, False),
]


@pytest.mark.parametrize("approx,exact,key,other,floor,positive_only", CASES)
def test_recall_and_exact_scores(spark, sf001, approx, exact, key, other, floor, positive_only):
    a = getattr(serving, approx)(spark, sf001).toPandas()
    e = getattr(serving, exact)(spark, sf001).toPandas()
    assert len(a) == len(e)
    target = e[e.score > 0] if positive_only else e
    recalls = []
    for g, grp in target.groupby(key):
        recalls.append(len(set(grp[other]) & set(a[a[key] == g][other])) / len(grp))
    assert sum(recalls) / len(recalls) >= floor
    merged = a.merge(e, on=[key, other], how="inner", suffixes=("", "_exact"))
    assert (merged.score - merged.score_exact).abs().max() < 1e-9
    for _, grp in a.groupby(key):
        ordered = grp.sort_values("rank").score.round(9).tolist()
        assert ordered == sorted(ordered, reverse=True)
