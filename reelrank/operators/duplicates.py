"""Movies that the catalogue lists twice, under different ids and with a misspelt title.

Two titles that differ by one slip (a letter too many, too few, replaced, or swapped with the next) become equal when one letter is left
out of each.  Movies that share such a shortened title are compared on what else is known of them.  How much each agreement
says is learned without examples: how often it happens by chance follows from the catalogue, and how often it holds
for true duplicates from expectation maximisation over the compared pairs.
"""

from __future__ import annotations

from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.context import shared_dir
from reelrank.functions.joins import spread_join

SHORTEST = 4
FIELDS = ("releaseYear", "genres")
ROUNDS = 50


def shortened(title):
    """A hash of the title and of each version of it without one letter."""
    without = lambda i: F.xxhash64(F.concat(F.substr(title, F.lit(1), i - 1), F.substr(title, i + 1)))
    return F.array_distinct(F.concat(F.array(F.xxhash64(title)), F.transform(F.sequence(F.lit(1), F.length(title)), without)))


def close_pairs(movies: DataFrame) -> DataFrame:
    """Pairs of movies with close titles: movieId, duplicateId, and 1, 0 or null (unknown) for each field that agrees or not."""
    known = movies.select("movieId", F.lower("title").alias("title"), "releaseYear", "genres").where(F.length("title") >= SHORTEST)
    keys = known.select("movieId", F.explode(shortened(F.col("title"))).alias("key"))
    often = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    keys = keys.join(often, "key")
    pairs = spread_join(keys, keys.withColumnRenamed("movieId", "duplicateId"), ["key"], ["duplicateId"]).where("movieId < duplicateId")
    sides = pairs.select("movieId", "duplicateId").distinct()
    for side, column in (("a", "movieId"), ("b", "duplicateId")):
        sides = sides.join(known.select(F.col("movieId").alias(column), F.struct(*FIELDS).alias(side)), column)
    agree = lambda field: (F.col(f"a.{field}") == F.col(f"b.{field}")).cast("int").alias(field)
    return sides.select("movieId", "duplicateId", *[agree(field) for field in FIELDS])


def chance_agreement(movies: DataFrame, field: str) -> float:
    """How often two movies picked at random agree on a field that both have."""
    counts = movies.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).cast("double").alias("n"))
    row = counts.agg(F.sum(F.col("n") * F.col("n")).alias("same"), F.sum("n").alias("n")).first()
    return row["same"] / row["n"] ** 2 if row["n"] else 0.5


def learn_weights(patterns: dict[tuple, int], chance: dict[str, float], rounds: int = ROUNDS) -> dict[tuple, float]:
    """The probability that a pair is a duplicate for each pattern of agreement, from how many pairs show it.

    Within each round the pairs are divided by the current probabilities, and the agreement of true duplicates is counted anew.
    One imagined pair of either kind keeps all probabilities off 0 and 1.
    """
    share, agree = 0.5, dict.fromkeys(chance, 0.9)
    found: dict[tuple, float] = {}
    for _ in range(rounds):
        for pattern in patterns:
            seen = [(field, value) for field, value in zip(chance, pattern) if value is not None]
            likely = lambda p: prod(p[field] if value else 1 - p[field] for field, value in seen)
            true, by_chance = share * likely(agree), (1 - share) * likely(chance)
            found[pattern] = true / (true + by_chance) if true + by_chance else 0.0
        share = (1 + sum(n * found[p] for p, n in patterns.items())) / (2 + sum(patterns.values()))
        for i, field in enumerate(chance):
            known = {p: n * found[p] for p, n in patterns.items() if p[i] is not None}
            agree[field] = (1 + sum(n for p, n in known.items() if p[i])) / (2 + sum(known.values()))
    return found


def find_duplicates(movies: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of catalogue rows that are probably one movie: movieId (the smaller), duplicateId and probability.

    ``movies`` has movieId, title, releaseYear and genres, one row per id.  Titles of less than four letters are not compared.
    """
    shared_dir(movies.sparkSession)
    pairs = close_pairs(movies).checkpoint()
    patterns = {tuple(r[f] for f in FIELDS): r["n"] for r in pairs.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("n")).collect()}
    probability = F.lit(0.0)
    for pattern, value in learn_weights(patterns, {f: chance_agreement(movies, f) for f in FIELDS}).items():
        same = reduce(Column.__and__, [F.col(f).eqNullSafe(F.lit(v)) for f, v in zip(FIELDS, pattern)])
        probability = F.when(same, value).otherwise(probability)
    return pairs.select("movieId", "duplicateId", probability.alias("probability")).where(F.col("probability") >= least)
