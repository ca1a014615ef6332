"""Each rule of cleaning and of the metrics, shown on the smallest rows that can break it."""

import datetime

import pytest
from pyspark.sql import functions as F

from reelrank.operators import cleaning, metrics

MOVIES = "movieId long, title string, genres string"
RATINGS = "userId long, movieId long, rating double, timestamp long"


@pytest.mark.parametrize("title, year", [
    ("Quarry (1931)", 1931), ("   Quarry (1931)   ", 1931), ("Quarry(1931)", 1931), ("(1931)", 1931), ("Quarry (1928) (1931)", 1931),
    ("Quarry 1931", None), ("Quarry (1931) uncut", None), ("Quarry (1931-32)", None), ("Quarry (193)", None), ("Quarry (19311)", None),
    ("Quarry (1931)\u00a0", None), ("Quarry (1931)\n", None), ("", None), (None, None)])
def test_year_comes_from_the_end_of_the_title(spark, title, year):
    row = cleaning.clean_movies(spark.createDataFrame([(70, title, "War")], MOVIES)).first()
    assert (row.releaseYear, row.title) == (year, None if title is None else title.strip(" "))


@pytest.mark.parametrize("given, kept", [("Musical|War ", "Musical|War"), (" (no genres listed)", None), ("\tWar", "\tWar"), ("", ""), (None, None)])
def test_genres(spark, given, kept):
    assert cleaning.clean_movies(spark.createDataFrame([(70, "Quarry", given)], MOVIES)).first().genres == kept


def test_of_repeated_movies_the_greatest_row_stays(spark):
    rows = [(70, None, "War"), (70, "quarry", None), (70, "quarry", "Crime"), (70, "QUARRY", "War"), (71, None, None)]
    found = cleaning.clean_movies(spark.createDataFrame(rows, MOVIES)).select("movieId", "title", "genres")
    assert sorted(map(tuple, found.collect())) == [(70, "quarry", "Crime"), (71, None, None)]


@pytest.mark.parametrize("stars, stays", [(0.5, True), (5.0, True), (0.49, False), (5.01, False), (-2.0, False), (None, False), (float("nan"), False)])
def test_stars_within_the_scale_stay(spark, stars, stays):
    assert cleaning.clean_ratings(spark.createDataFrame([(8, 70, stars, 0)], RATINGS)).count() == stays


def test_one_rating_per_user_movie_and_second(spark):
    day = 86_400
    rows = [(8, 70, stars, at) for at in (day, 2 * day) for stars in (1.5, 3.5, 2.5)] + [(8, 70, 1.5, day), (6, 70, 0.5, day)]
    found = cleaning.clean_ratings(spark.createDataFrame(rows, RATINGS)).orderBy("userId", "sourceTimestamp").collect()
    assert [(r.userId, r.rating) for r in found] == [(6, 0.5), (8, 3.5), (8, 3.5)]
    assert [r.ratingTimestamp for r in found] == [datetime.datetime(1970, 1, d) for d in (2, 2, 3)]


def test_tags_are_equal_after_case_and_spaces(spark):
    given = ["  slow burn", "Slow Burn", "slow\tburn", "\n", "", "     ", None, "\u00c9POQUE"]
    tags = cleaning.clean_tags(spark.createDataFrame([(8, 70, tag, 3) for tag in given], "userId long, movieId long, tag string, timestamp long"))
    assert sorted(r.tag for r in tags.collect()) == ["\n", "slow\tburn", "slow burn", "\u00e9poque"]


def test_external_ids_become_whole_numbers(spark):
    links = cleaning.clean_links(spark.createDataFrame([(70, 31, 12.0), (71, 32, None)], "movieId long, imdbId long, tmdbId double"))
    assert links.schema["tmdbId"].dataType.typeName() == "long" and sorted(r.tmdbId or 0 for r in links.collect()) == [0, 12]


def test_votes_pull_the_weighted_rating_from_the_global_mean_to_the_own_one(spark):
    votes = spark.range(0, 501, 50).withColumn("w", metrics.weighted_rating(F.col("id"), F.lit(1.0), F.lit(3.0)))
    found = [r.w for r in votes.orderBy("id").collect()]
    assert found[:2] == [3.0, 2.0] and found == sorted(found, reverse=True) and found[10] == pytest.approx(1 + 2 / 11)


def test_metrics_of_a_small_catalogue(spark):
    movies = spark.createDataFrame([(i, "M", None, None) for i in (70, 71, 72)], f"{MOVIES}, releaseYear int")
    # 50 votes of 2 stars and 150 of 4 make a global mean of 3.5; a movie missing from the catalogue counts for it too.
    ratings = spark.range(200).select(F.col("id").alias("userId"), F.when(F.col("id") < 50, 70).when(F.col("id") < 100, 71).otherwise(99).alias("movieId"),
                                      F.when(F.col("id") < 50, 2.0).otherwise(4.0).alias("rating"))
    found = metrics.movie_metrics(movies, ratings).select("movieId", "ratingCount", "averageRating", "weightedRating", "popularityScore")
    assert sorted(map(tuple, found.collect())) == [(70, 50, 2.0, 2.75, 1.0), (71, 50, 4.0, 3.75, 1.0), (72, 0, 3.5, 3.5, 0.0)]
