"""Item-based collaborative filtering by co-rating cosine.

Each eligible movie is a sparse vector over users holding its mean rating
per user (missing = 0).  Norms cover all of a movie's raters.  Vectors are
scaled to unit length first; the cosine of two movies is then the sum over
shared raters of the product of their weights.  Blocks of whole vectors are
compared, because a join on the user id would shuffle a row for every two
movies that a user rated (see ``functions.similarity``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.similarity import block_neighbors, top_neighbors, unit_rows


def interaction_matrix(ratings: DataFrame, eligible: DataFrame) -> DataFrame:
    """(movieId, userId, rating): mean rating per pair, eligible movies only."""
    return (
        ratings.join(eligible.select("movieId"), "movieId", "left_semi")
        .groupBy("movieId", "userId")
        .agg(F.avg("rating").alias("rating"))
    )


def item_vectors(matrix: DataFrame) -> DataFrame:
    """Unit-length item vectors (movieId, userId, w)."""
    return unit_rows(matrix, "movieId", "userId", "rating")


def item_neighbors(vectors: DataFrame, seed_ids: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` co-rating neighbours of each seed: (seedId, rank, movieId, score).

    Norms are computed over all raters before the seed filter; only the seed
    side is restricted, so only requested seeds are compared.
    """
    seeds = vectors.join(seed_ids.select(F.col("seedId").alias("movieId")), "movieId", "left_semi")
    return top_neighbors(block_neighbors(seeds, vectors, "movieId", "userId", k), seed_ids, candidates, k)
