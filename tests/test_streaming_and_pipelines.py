import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelrank.operators import cleaning, metrics
from reelrank.plans.pipelines import run_bronze
from reelrank.streaming.profiles import stream_profiles

from .helpers import rows_of


def _split_ratings(src, landing, parts):
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}")
        os.makedirs(path)
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(path, "movie_ratings.parquet"))
        paths.append(path)
    return paths


def _stream_from(spark, folder):
    schema = spark.read.parquet(folder + "/*/movie_ratings.parquet").schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_live_profiles_equal_batch_preferences_after_restarts(spark, sf001, tmp_path):
    landing, staged = tmp_path / "landing", tmp_path / "staged"
    landing.mkdir()
    source, movies = spark.read.parquet(f"{sf001}/movie_ratings.parquet"), cleaning.clean_movies(spark.read.parquet(f"{sf001}/movie_catalog.parquet"))
    for i, part in enumerate(_split_ratings(f"{sf001}/movie_ratings.parquet", str(staged), 4)):
        os.rename(part, landing / os.path.basename(part))
        if i % 2:
            # A new query continues where the last one stopped.
            found = stream_profiles(spark, _stream_from(spark, str(landing)), movies, str(tmp_path / "out"))
            assert found.where("status = 'lapsed'").count() > 0
    ratings = cleaning.clean_ratings(source)
    last = ratings.groupBy("userId").agg(F.max("ratingTimestamp").alias("lastRatedAt"))
    lapsed = F.col("lastRatedAt") < ratings.agg(F.max("ratingTimestamp")).scalar() - F.expr("interval 180 days")
    expected = metrics.user_preferences(movies, ratings).join(last, "userId").withColumn("status", F.when(lapsed, "lapsed").otherwise("active"))
    assert rows_of(found) == rows_of(expected.select(*found.columns))


def test_bronze_checks_missing_empty_and_columns(spark, tmp_path):
    good = tmp_path / "movies.csv"
    good.write_text('movieId,title,genres\n1,"""artsy"", x",Drama\n')
    sources = {"movies": str(good), "ratings": str(tmp_path / "missing.csv"), "tags": "", "links": ""}
    with pytest.raises(FileNotFoundError):
        run_bronze(spark, sources, str(tmp_path / "bronze"), fmt="csv")
    assert spark.read.parquet(str(tmp_path / "bronze" / "movies.parquet")).first().title == '"artsy", x'
    empty = tmp_path / "ratings.csv"
    empty.write_text("userId,movieId,rating,timestamp\n")
    sources["ratings"] = str(empty)
    with pytest.raises(ValueError):
        run_bronze(spark, sources, str(tmp_path / "bronze2"), fmt="csv")
    narrow = tmp_path / "narrow.csv"
    narrow.write_text("userId,movieId\n1,2\n")
    sources["ratings"] = str(narrow)
    with pytest.raises(ValueError, match="rating"):
        run_bronze(spark, sources, str(tmp_path / "bronze3"), fmt="csv")
