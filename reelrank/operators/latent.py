"""Taste vectors: a short vector for every user and movie whose inner product predicts stars.

The plain rating model gives what is known without taste: how a movie and a user depart from the mean.  Alternating
least squares then finds vectors for what is left.  The departures are written into the vectors as
well, so that whoever loads them needs nothing else but each movie's mean rating.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.topk import score_key, top_k_per_group
from reelrank.operators import rating_model
from reelrank.operators.cleaning import MAX_RATING, MIN_RATING
from reelrank.sources.layers import materialize, read_layer

FACTORS = "kind string, id bigint, factors array<double>"
BLOCK_MOVIES = 1 << 17
ROWS = 256
# Movies of the first stretch that is compared with users, and of the longest.
FIRST_MOVIES = 256
MOST_MOVIES = 1024


def number_ids(ids: DataFrame, root: str, name: str) -> DataFrame:
    """Give every distinct id (any 64-bit number) a number from 0 without gaps: id, number.

    Each partition numbers its own ids; only the sizes of partitions pass through the driver.
    """
    parts = materialize(ids.distinct().withColumn("part", F.spark_partition_id()), root, f"{name}_parts")
    sizes = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    before, starts = 0, []
    for part in sorted(sizes):
        starts += [F.lit(part), F.lit(before)]
        before += sizes[part]
    start = F.element_at(F.create_map(*starts), F.col("part")) if starts else F.lit(0)
    numbered = top_k_per_group(parts, ["part"], [F.col("id")], 2**31 - 1, "place")
    return materialize(numbered.select("id", (start + F.col("place") - 1).cast("int").alias("number")), root, name)


def learn(ratings: DataFrame, root: str, rank: int = 8, penalty: float = 0.2, rounds: int = 8) -> DataFrame:
    """Learn from (userId, movieId, rating), store the model under ``root`` and return its vectors: kind, id, factors.

    The stars of a user for a movie are the movie's mean plus the inner product of both vectors.  Users and movies
    without ratings have no vector.  A user's repeated ratings of one movie are averaged.
    """
    spark = ratings.sparkSession
    rating_model.learn(ratings, root)
    mean = _overall(spark, root)
    movies, users = read_layer(spark, root, "movies"), read_layer(spark, root, "users")
    numbers = {kind: number_ids(table.select(F.col(f"{kind}Id").alias("id")), root, f"{kind}_numbers") for kind, table in (("user", users), ("movie", movies))}
    rest = ratings.groupBy("userId", "movieId").agg(F.avg("rating").alias("rating")).join(movies, "movieId").join(users, "userId")
    for kind, table in numbers.items():
        rest = rest.join(table.select(F.col("id").alias(f"{kind}Id"), F.col("number").alias(kind)), f"{kind}Id")
    rest = materialize(rest.select("user", "movie", (F.col("rating") - mean - F.col("movieOffset") - F.col("userOffset")).alias("rest")), root, "rest")
    if rest.isEmpty():
        return materialize(spark.range(0).select(F.lit("").alias("kind"), "id", F.array(F.lit(0.0)).alias("factors")), root, "factors")
    model = ALS(rank=rank, regParam=penalty, maxIter=rounds, seed=7, userCol="user", itemCol="movie", ratingCol="rest", checkpointInterval=2).fit(rest)

    def vectors(kind: str, found: DataFrame, table: DataFrame, *known) -> DataFrame:
        found = found.join(numbers[kind].withColumnsRenamed({"id": "id_", "number": "id"}), "id").select(F.col("id_").alias("id"), "features")
        taste = F.transform("features", lambda x: x.cast("double"))
        return table.withColumnRenamed(f"{kind}Id", "id").join(found, "id").select(
            F.lit(kind).alias("kind"), "id", F.concat(F.array(*known), taste).alias("factors"))

    one = F.lit(1.0)
    every = vectors("user", model.userFactors, users, one, F.col("userOffset")).unionByName(
        vectors("movie", model.itemFactors, movies, mean + F.col("movieOffset") - F.col("movieMean"), one))
    return materialize(every, root, "factors")


def _overall(spark: SparkSession, root: str):
    """The mean of all ratings; a model that learned from nothing expects the middle of the scale."""
    return F.coalesce(read_layer(spark, root, "overall").select("mean").scalar(), F.lit((MIN_RATING + MAX_RATING) / 2))


def _inner(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def predict(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Add baseline (the movie's mean, else the overall mean) and prediction to rows with userId and movieId."""
    vectors = read_layer(spark, root, "factors")
    side = lambda kind: vectors.where(F.col("kind") == kind).select(F.col("id").alias(f"{kind}Id"), F.col("factors").alias(kind))
    means = read_layer(spark, root, "movies").select("movieId", "movieMean")
    joined = rows.join(means, "movieId", "left").join(side("movie"), "movieId", "left").join(side("user"), "userId", "left")
    baseline = F.coalesce("movieMean", _overall(spark, root))
    stars = baseline + F.coalesce(_inner("user", "movie"), F.lit(0.0))
    return joined.select(*rows.columns, baseline.alias("baseline"), F.greatest(F.lit(MIN_RATING), F.least(F.lit(MAX_RATING), stars)).alias("prediction"))


def _best_unseen(ids: np.ndarray, means: np.ndarray, vectors: np.ndarray, k: int):
    """The ``k`` movies of a block with most predicted stars for each user, without those the user rated.

    Movies are in order of id and are compared a stretch at a time.  A later movie loses ties, so only the few that beat a
    user's last place so far are sorted.
    """
    columns = np.vstack([vectors.T, means])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                users = part.column("userId").to_numpy()
                tastes = np.column_stack([part.column("factors").flatten().to_numpy().reshape(len(users), -1), np.ones(len(users))])
                seen = part.column("seen")
                by = np.repeat(np.arange(len(users)), seen.value_lengths().to_numpy())
                rated = seen.flatten().to_numpy()
                place = np.minimum(np.searchsorted(ids, rated), len(ids) - 1)
                here = np.flatnonzero(ids[place] == rated)
                here = here[np.argsort(place[here])]
                by, place = by[here], place[here]
                row, col, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
                floor, start, size = np.full(len(users), -np.inf), 0, FIRST_MOVIES
                while start < len(ids):
                    stars = tastes @ columns[:, start : start + size]
                    a, b = np.searchsorted(place, [start, start + size])
                    stars[by[a:b], place[a:b] - start] = -np.inf
                    r, c = np.divmod(np.flatnonzero(stars > floor[:, None]), stars.shape[1])
                    if len(r):
                        row, col = np.concatenate([row, r]), np.concatenate([col, c + start])
                        score = np.concatenate([score, np.clip(stars[r, c], MIN_RATING, MAX_RATING).round(9)])
                        order = np.lexsort((col, -score, row))
                        rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
                        order, last = order[rank < k], order[rank == k - 1]
                        floor[row[last]] = np.where(score[last] < MAX_RATING, score[last], np.inf)
                        row, col, score = row[order], col[order], score[order]
                    start, size = start + size, min(2 * size, MOST_MOVIES)
                yield pa.RecordBatch.from_arrays([pa.array(users[row]), pa.array(ids[col]), pa.array(score)], names=["userId", "movieId", "score"])

    return run


def recommend_unseen(spark: SparkSession, ratings: DataFrame, eligible: DataFrame, root: str, k: int = 10) -> DataFrame:
    """For every user in ``ratings`` the ``k`` eligible movies with most predicted stars among those they have not rated.

    Users and movies that the model does not know count as average ones.  Stored under ``root`` as ``recommendations``: userId, rank, movieId, score.  Movie vectors go to all tasks in blocks of bounded size; a
    user's rated movies are at most as many as the catalogue has.
    """
    vectors = read_layer(spark, root, "factors")
    first = vectors.select(F.size("factors")).first()
    plain = F.array_repeat(F.lit(0.0), first[0] if first else 1)
    side = lambda kind: vectors.where(F.col("kind") == kind).select(F.col("id").alias(f"{kind}Id"), "factors")
    movies = eligible.select("movieId").join(side("movie"), "movieId", "left").join(read_layer(spark, root, "movies"), "movieId", "left")
    movies = materialize(movies.select("movieId", F.coalesce("movieMean", _overall(spark, root)).alias("movieMean"), F.coalesce("factors", plain).alias("factors")),
                         root, "eligible_vectors")
    seen = ratings.groupBy("userId").agg(F.collect_set("movieId").alias("seen"))
    users = seen.join(side("user"), "userId", "left").withColumn("factors", F.coalesce("factors", plain))
    found = spark.range(0).select(F.col("id").alias("userId"), F.col("id").alias("movieId"), F.lit(0.0).alias("score"))
    blocks = -(-movies.count() // BLOCK_MOVIES)
    for block in range(blocks):
        part = movies.where(F.pmod(F.xxhash64("movieId"), F.lit(blocks)) == block).orderBy("movieId").toPandas()
        if len(part):
            search = _best_unseen(part["movieId"].to_numpy(), part["movieMean"].to_numpy(), np.stack(part["factors"]), k)
            found = found.unionByName(users.mapInArrow(search, "userId bigint, movieId bigint, score double"))
    best = top_k_per_group(found, ["userId"], [score_key("score").desc(), F.col("movieId")], k)
    return materialize(best.select("userId", "rank", "movieId", "score"), root, "recommendations")
