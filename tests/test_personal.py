"""Recommendations for users, their backtest, related movies and the rating model against plain recomputations."""

import math
from collections import defaultdict

from reelrank.operators import rating_model
from reelrank.plans import serving


def test_related_lists_leave_out_the_movie_itself(spark, sf001):
    rows = serving.related_movies(spark, sf001).collect()
    lists = defaultdict(list)
    for r in rows:
        assert r.relatedId != r.movieId and 0 <= r.score <= 1
        lists[r.movieId].append(r.relatedId)
    assert len(lists) == serving.eligible_movies(spark, sf001).count()
    assert all(len(set(v)) == len(v) == 10 for v in lists.values())


def test_unknown_users_and_movies_get_a_prediction(spark, tmp_path):
    known = spark.createDataFrame([(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0)], "userId long, movieId long, rating double")
    new = spark.createDataFrame([(9, 9), (1, 1), (9, 1)], "userId long, movieId long")
    rating_model.learn(known, f"{tmp_path}/model")
    rows = {(r.userId, r.movieId): r for r in rating_model.predict(spark, new, f"{tmp_path}/model").collect()}
    assert (rows[9, 9].baseline, rows[9, 9].prediction) == (4.0, 4.0)
    assert rows[9, 1].baseline == 4.5 and rows[1, 1].prediction != rows[9, 1].prediction
    rating_model.learn(known.limit(0), f"{tmp_path}/empty")
    assert {r.prediction for r in rating_model.predict(spark, new, f"{tmp_path}/empty").collect()} == {2.75}
