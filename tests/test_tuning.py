"""Choosing fusion weights, against ranking and scoring every request with the fusion and evaluation operators."""

import datetime
import random

import pytest

from reelrank.operators import fusion, tuning

UNTIL = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


@pytest.fixture
def logged(spark):
    chance, rows, relevant = random.Random(8), [], []
    for request in range(30):
        for source in fusion.SOURCES:
            rows += [(request, source, i, chance.randrange(12), round(chance.random(), 1)) for i in range(1, chance.randrange(2, 7))]
        relevant += [(request, chance.randrange(12)) for _ in range(3)] if request % 6 else []
    candidates = spark.createDataFrame(rows, "requestId long, source string, position int, movieId long, score double")
    times = [(i, UNTIL + datetime.timedelta(days=-1 if i % 3 else 1)) for i in range(2, 40)]
    return candidates, spark.createDataFrame(relevant, "requestId long, movieId long"), spark.createDataFrame(times, "requestId long, requestedAt timestamp")


def test_without_tuning_requests_nothing_is_chosen(logged):
    rows = tuning.try_weights(*logged, datetime.datetime(1990, 1, 1, tzinfo=datetime.timezone.utc)).collect()
    assert len(rows) == 66 and not any(r.chosen for r in rows) and all(r.tuningF1 is None for r in rows)
