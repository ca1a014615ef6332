"""Gold aggregates: per-movie, per-genre and per-user metrics and content features.

Ratings are read once, into one count and sum per movie.  Global figures (the
mean rating over all ratings, the largest vote count) come from that small
table as scalar subqueries: Spark runs them once and inlines the value, so no
table is joined against a replicated row and nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.context import shared_dir
from reelrank.functions.text import genres_text, labelled, number_text

# Votes at which the Bayesian weighted rating trusts a movie's own mean and
# the global mean equally.
MINIMUM_VOTES_WEIGHTED = 50
NO_TAGS = "No tags available"

MOVIE_COLUMNS = [
    "movieId",
    "title",
    "releaseYear",
    "genres",
    "ratingCount",
    "averageRating",
    "weightedRating",
    "popularityScore",
]


def rating_totals(ratings: DataFrame) -> DataFrame:
    """(movieId, ratingCount, ratingSum) of every rated movie; the hot movie is reduced on the map side."""
    return ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratingCount"), F.sum("rating").alias("ratingSum"))


def stats_from_totals(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Count and mean per catalogue movie from (movieId, ratingCount, ratingSum); several rows of a movie add up.

    The global mean covers every rating, including ratings of movies missing from the catalogue.
    """
    per_movie = totals.groupBy("movieId").agg(F.sum("ratingCount").alias("n"), F.sum("ratingSum").alias("s"))
    global_mean = totals.agg(F.sum("ratingSum") / F.sum("ratingCount")).scalar()
    return (
        movies.select("movieId")
        .join(per_movie, "movieId", "left")
        .select(
            "movieId",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("ratingCount"),
            F.coalesce(F.col("s") / F.col("n"), global_mean).alias("averageRating"),
            global_mean.alias("globalAverage"),
        )
    )


def item_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count and mean of each catalogue movie's ratings; unrated movies get the global mean.

    The totals per movie are checkpointed, because the counts, the global mean and
    the largest count all derive from them and would each read the ratings again.
    """
    shared_dir(ratings.sparkSession)
    return stats_from_totals(movies, rating_totals(ratings).checkpoint())


def weighted_rating(v, r, c, m: int = MINIMUM_VOTES_WEIGHTED):
    """v/(v+m)*R + m/(v+m)*C, or C when there are no votes."""
    v = v.cast("double")
    return F.when(v <= 0, c).otherwise((v / (v + m)) * r + (F.lit(float(m)) / (v + m)) * c)


def metrics_from_stats(movies: DataFrame, stats: DataFrame, m: int = MINIMUM_VOTES_WEIGHTED) -> DataFrame:
    """Movie metrics from per-movie (ratingCount, averageRating, globalAverage)."""
    max_votes = stats.agg(F.max("ratingCount")).scalar()
    joined = movies.select("movieId", "title", "releaseYear", "genres").join(stats, "movieId")
    v, r, c = F.col("ratingCount"), F.col("averageRating"), F.col("globalAverage")
    return joined.select(
        "movieId",
        "title",
        "releaseYear",
        "genres",
        "ratingCount",
        F.round(r, 3).alias("averageRating"),
        F.round(weighted_rating(v, r, c, m), 3).alias("weightedRating"),
        F.round(F.try_divide(v.cast("double"), max_votes), 4).alias("popularityScore"),
    )


def movie_metrics(movies: DataFrame, ratings: DataFrame, m: int = MINIMUM_VOTES_WEIGHTED) -> DataFrame:
    """Vote count, rounded mean, Bayesian weighted rating and popularity per catalogue movie."""
    return metrics_from_stats(movies, item_rating_stats(movies, ratings), m)


def split_genres(c):
    return F.split(c, r"\|")


def genre_metrics(metrics: DataFrame) -> DataFrame:
    """Per genre: distinct movies and unweighted means of the movies' rounded figures."""
    exploded = metrics.where(F.col("genres").isNotNull()).select(
        "movieId",
        F.explode(F.array_distinct(split_genres(F.col("genres")))).alias("genreName"),
        "averageRating",
        "weightedRating",
        "popularityScore",
    )
    return (
        exploded.groupBy("genreName")
        .agg(
            F.countDistinct("movieId").alias("movieCount"),
            F.round(F.avg("averageRating"), 3).alias("averageRating"),
            F.round(F.avg("weightedRating"), 3).alias("averageWeightedRating"),
            F.round(F.avg("popularityScore"), 4).alias("averagePopularity"),
        )
        .orderBy(F.col("averageWeightedRating").desc(), F.col("genreName"))
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rating rows, mean, min, max and sample variance (null for one row).

    The variance is formed from the sums ``(n * sum(x^2) - sum(x)^2) / (n (n - 1))``:
    star ratings are half steps, so both sums and the numerator are exact
    and the rounded variance is not pushed across a rounding boundary by
    accumulated error (1.1875 rounds to 1.188, not 1.187).
    """
    stats = ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("moviesRated"),
        F.avg("rating").alias("_mean"),
        F.min("rating").alias("minimumRating"),
        F.max("rating").alias("maximumRating"),
        F.sum("rating").alias("_s1"),
        F.sum(F.col("rating") * F.col("rating")).alias("_s2"),
    )
    n = F.col("moviesRated").cast("double")
    variance = F.when(n > 1, (n * F.col("_s2") - F.col("_s1") * F.col("_s1")) / (n * (n - 1)))
    return stats.select(
        "userId",
        "moviesRated",
        F.round("_mean", 3).alias("averageRatingGiven"),
        "minimumRating",
        "maximumRating",
        F.round(variance, 3).alias("ratingVariance"),
    )


def favorite_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each user's most often rated genre; ties go to the first name by code point.

    The (user, genre) counts are reduced on the map side after the join; the
    arg-max is a ``min`` over ``(-count, name)`` structs, an aggregation with a
    partial step instead of a sort of each user's genres.
    """
    genres = movies.where(F.col("genres").isNotNull()).select(
        "movieId", split_genres(F.col("genres")).alias("names")
    )
    per_genre = (
        ratings.select("userId", "movieId")
        .join(genres, "movieId")
        .select("userId", F.explode("names").alias("genreName"))
        .groupBy("userId", "genreName")
        .agg(F.count(F.lit(1)).alias("genreCount"))
    )
    best = per_genre.groupBy("userId").agg(
        F.min(F.struct((-F.col("genreCount")).alias("neg"), F.col("genreName"))).alias("b")
    )
    return best.select(
        "userId",
        F.col("b.genreName").alias("favoriteGenre"),
        (-F.col("b.neg")).cast("bigint").alias("genreCount"),
    )


def user_preferences(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """User rating statistics with the favourite genre (null when the user has none)."""
    fav = favorite_genre(movies, ratings).select("userId", "favoriteGenre")
    return user_rating_stats(ratings).join(fav, "userId", "left")


def tag_rollup(tags: DataFrame) -> DataFrame:
    """Each tagged movie's distinct tags, sorted by code point and joined with ', '.

    Distinct (movie, tag) pairs are formed first by a distributed grouping,
    so the per-movie collection only receives distinct values.
    """
    distinct_tags = tags.select("movieId", "tag").distinct()
    return distinct_tags.groupBy("movieId").agg(
        F.array_join(F.array_sort(F.collect_list("tag")), ", ").alias("tags"),
        F.count(F.lit(1)).alias("tagCount"),
    )


def content_text(title, genres, tags, average, weighted, popularity):
    """Labelled text used for TF-IDF similarity; null values drop out with their label."""
    return F.concat_ws(
        ". ",
        labelled("Title: ", title),
        labelled("Genres: ", genres_text(genres)),
        labelled("Tags: ", tags),
        labelled("Average Rating: ", number_text(F.round(average, 2))),
        labelled("Weighted Rating: ", number_text(F.round(weighted, 2))),
        labelled("Popularity Score: ", number_text(F.round(popularity, 4))),
    )


def recommendation_features(metrics: DataFrame, tags: DataFrame) -> DataFrame:
    """Movie metrics plus the tag string and the labelled content text."""
    rolled = tag_rollup(tags).select("movieId", "tags")
    joined = metrics.join(rolled, "movieId", "left").withColumn(
        "tags", F.coalesce(F.col("tags"), F.lit(NO_TAGS))
    )
    return joined.select(
        *MOVIE_COLUMNS,
        "tags",
        content_text(
            F.col("title"),
            F.col("genres"),
            F.col("tags"),
            F.col("averageRating"),
            F.col("weightedRating"),
            F.col("popularityScore"),
        ).alias("contentText"),
    )


def embedding_text(metrics: DataFrame) -> DataFrame:
    """Short text embedded for every movie: title, genres and one-decimal average."""
    text = F.concat_ws(
        ". ",
        F.col("title"),
        labelled("Genres: ", genres_text(F.col("genres"))),
        labelled("Average rating: ", number_text(F.round(F.col("averageRating"), 1))),
    )
    return metrics.select(*MOVIE_COLUMNS, text.alias("combinedText"))
