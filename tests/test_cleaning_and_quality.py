from reelrank.operators import cleaning, metrics


def test_clean_ratings_is_idempotent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/movie_ratings.parquet")
    once = cleaning.clean_ratings(raw)
    again = cleaning.clean_ratings(once.withColumnRenamed("sourceTimestamp", "timestamp").drop("ratingTimestamp"))
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_user_preferences_single_rating(spark):
    movies = spark.createDataFrame([(1, "A", "Drama|Action", None)], "movieId long, title string, genres string, releaseYear int")
    ratings = spark.createDataFrame([(9, 1, 4.0)], "userId long, movieId long, rating double")
    row = metrics.user_preferences(movies, ratings).first()
    assert row.ratingVariance is None and row.favoriteGenre == "Action"


def test_content_text_formats_numbers(spark):
    m = spark.createDataFrame(
        [(1, "T (1999)", 1999, None, 3, 4.0, 3.9, 0.0003)],
        "movieId long, title string, releaseYear int, genres string, ratingCount long, averageRating double, "
        "weightedRating double, popularityScore double",
    )
    tags = spark.createDataFrame([], "userId long, movieId long, tag string, sourceTimestamp long, tagTimestamp timestamp")
    text = metrics.recommendation_features(m, tags).first().contentText
    assert text == ("Title: T (1999). Tags: No tags available. Average Rating: 4.0. "
                    "Weighted Rating: 3.9. Popularity Score: 3.0E-4")
