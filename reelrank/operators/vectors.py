"""Vector store, exact k-nearest-neighbour search and semantic reranking.

Exact kNN over ``requests x movies`` is computed block by block: each pair of
a query block and a corpus block is one product of two dense
matrices with NumPy, of which the local top k per query remain, and a final
per-request top k merges the block results.  No block holds more than
``block_rows`` vectors of either side and none is copied (see
``functions.blocks``), so memory per task stays fixed as both tables grow; the
total work is the inherent queries x corpus product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.blocks import ROW, best_columns, best_partners
from reelrank.functions.text import is_blank, strip_unicode
from reelrank.functions.topk import score_key, top_k_per_group
from reelrank.operators.metrics import MOVIE_COLUMNS

# Genre aliases found in free text (lower case) and the genre each names.
GENRE_ALIASES = [
    ("action", "Action"),
    ("adventure", "Adventure"),
    ("animation", "Animation"),
    ("animated", "Animation"),
    ("children", "Children"),
    ("kids", "Children"),
    ("family", "Children"),
    ("comedy", "Comedy"),
    ("funny", "Comedy"),
    ("crime", "Crime"),
    ("documentary", "Documentary"),
    ("drama", "Drama"),
    ("fantasy", "Fantasy"),
    ("horror", "Horror"),
    ("imax", "IMAX"),
    ("musical", "Musical"),
    ("mystery", "Mystery"),
    ("romance", "Romance"),
    ("romantic", "Romance"),
    ("thriller", "Thriller"),
    ("war", "War"),
    ("western", "Western"),
    ("film noir", "Film-Noir"),
    ("noir", "Film-Noir"),
    ("sci-fi", "Sci-Fi"),
    ("scifi", "Sci-Fi"),
    ("science fiction", "Sci-Fi"),
]

# Weights of the semantic rerank: cosine and share of wanted genres.
COSINE_WEIGHT = 0.75
GENRE_WEIGHT = 0.25


def vector_norm(v: Column) -> Column:
    """Euclidean norm of a numeric array, computed in double."""
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def unit_vector(v: Column, norm: Column, element_type: str = "float") -> Column:
    """Each element divided by the norm; an all-zero vector stays all zero.

    The norm is repeated into an array and zipped with the vector, so it is
    evaluated once per row; referenced inside a ``transform`` lambda it would
    be re-evaluated for every element.
    """
    scaled = F.zip_with(
        v, F.array_repeat(norm, F.size(v)), lambda x, n: (x.cast("double") / n).cast(element_type)
    )
    return F.when(norm > 0, scaled).otherwise(F.transform(v, lambda x: x.cast(element_type)))


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """(movieId, norm, embedding) with every stored vector scaled to unit length."""
    with_norm = vectors.withColumn("norm", vector_norm(F.col("embedding")))
    return with_norm.select("movieId", "norm", unit_vector(F.col("embedding"), F.col("norm")).alias("embedding"))


def vector_store(vectors: DataFrame, metrics: DataFrame) -> DataFrame:
    """One unit vector per movie present in both inputs, with its metrics.

    A movie with several vectors keeps the element-wise greatest one.
    """
    best = vectors.groupBy("movieId").agg(F.max("embedding").alias("embedding"))
    unit = best.select("movieId", unit_vector(F.col("embedding"), vector_norm(F.col("embedding"))).alias("embedding"))
    return metrics.select(*MOVIE_COLUMNS).join(unit, "movieId").select(*MOVIE_COLUMNS, "embedding")


def query_texts(requests: DataFrame) -> DataFrame:
    """(requestId, query) for requests whose query is not blank."""
    return requests.where(~is_blank(F.col("query"))).select("requestId", "query")


def unit_queries(requests: DataFrame, query_vectors: DataFrame) -> DataFrame:
    """(requestId, embedding) unit query vectors (double) of non-blank queries."""
    qv = query_vectors.join(query_texts(requests).select("requestId"), "requestId", "left_semi")
    norm = vector_norm(F.col("embedding"))
    return qv.select("requestId", unit_vector(F.col("embedding"), norm, "double").alias("embedding"))


def _usable(frame: pd.DataFrame, size: int) -> tuple[pd.DataFrame, np.ndarray]:
    """The rows whose vector has ``size`` numbers and no null, and these vectors as a matrix."""
    frame = frame[frame["embedding"].map(lambda v: v is not None and len(v) == size)]
    if frame.empty:
        return frame, np.zeros((0, size))
    matrix = np.stack(frame["embedding"].to_numpy()).astype(np.float64)
    whole = np.isfinite(matrix).all(axis=1)
    return frame[whole], matrix[whole]


def _block_top_k(k: int):
    def run(q: pd.DataFrame, c: pd.DataFrame, floor: np.ndarray) -> pd.DataFrame:
        # A malformed vector drops out alone; the length that most corpus vectors have is the right one.
        q[ROW] = np.arange(len(q))
        lengths = c["embedding"].map(len, na_action="ignore").mode()
        (q, qm), (c, cm) = [_usable(side, int(lengths.iloc[0]) if len(lengths) else 0) for side in (q, c)]
        places, ids = q[ROW].to_numpy(), c["movieId"].to_numpy()
        rows = cols = np.zeros(0, dtype=np.int64)
        scores = qm @ cm.T
        if scores.size:
            rows, cols = best_columns(scores, ids, k, floor[places])
        return pd.DataFrame({
            "requestId": q["requestId"].to_numpy()[rows],
            "movieId": ids[cols],
            "title": c["title"].to_numpy()[cols],
            "score": scores[rows, cols],
            ROW: places[rows],
        })

    return run


def vector_search(queries: DataFrame, corpus: DataFrame, k: int = 10, block_rows: int = 2048) -> DataFrame:
    """Exact top ``k`` corpus vectors per query by inner product.

    ``queries``: (requestId, embedding) unit vectors; ``corpus``: (movieId,
    title, embedding) unit vectors.  Order: score descending (rounded to 9
    decimals), then movieId.  Returns (requestId, rank, movieId, title, score).
    """
    if k < 1:
        raise ValueError("top_k must be at least 1")
    local = best_partners(
        queries.select("requestId", "embedding"), corpus.select("movieId", "title", "embedding"), _block_top_k(k),
        "requestId bigint, movieId bigint, title string, score double", k, block_rows=block_rows,
    )
    ranked = top_k_per_group(local, ["requestId"], [score_key("score").desc(), F.col("movieId").asc()], k)
    return ranked.select("requestId", "rank", "movieId", "title", "score")


def query_genres(requests: DataFrame, aliases=GENRE_ALIASES) -> DataFrame:
    """(requestId, genres): sorted distinct genres whose alias occurs in the lower-cased query."""
    lowered = F.lower(F.col("query"))
    hits = F.array(*[F.when(F.contains(lowered, F.lit(a)), F.lit(g)) for a, g in aliases])
    return requests.where(F.col("query").isNotNull()).select(
        "requestId", F.array_sort(F.array_distinct(F.array_compact(hits))).alias("genres")
    )


def movie_genre_set(genres: Column) -> Column:
    """Genre names of a pipe-separated string, stripped, empty pieces dropped."""
    pieces = F.transform(F.split(genres, r"\|"), lambda g: strip_unicode(g))
    return F.filter(pieces, lambda g: F.length(g) > 0)


def semantic_rerank(candidates: DataFrame, wanted: DataFrame, metrics: DataFrame, top_k: int) -> DataFrame:
    """Rerank vector candidates by 0.75 * cosine + 0.25 * share of wanted genres.

    ``candidates``: (requestId, rank, movieId, score) from ``vector_search``;
    ``wanted``: (requestId, genres).  Returns RECS rows with source 'semantic'.
    """
    movies = metrics.select(*MOVIE_COLUMNS)
    joined = (
        candidates.select("requestId", F.col("rank").alias("vrank"), "movieId", F.col("score").alias("cosine"))
        .join(wanted.select("requestId", F.col("genres").alias("wanted")), "requestId", "left")
        .join(movies, "movieId")
    )
    n_wanted = F.coalesce(F.size("wanted"), F.lit(0))
    have = F.coalesce(movie_genre_set(F.col("genres")), F.array().cast("array<string>"))
    matched = F.size(F.array_intersect(F.col("wanted"), have))
    ratio = F.when(n_wanted > 0, matched / n_wanted).otherwise(F.lit(0.0))
    scored = joined.withColumn("score", F.lit(COSINE_WEIGHT) * F.col("cosine") + F.lit(GENRE_WEIGHT) * ratio)
    ranked = top_k_per_group(scored, ["requestId"], [score_key("score").desc(), F.col("vrank").asc()], top_k)
    return ranked.select("requestId", "rank", *MOVIE_COLUMNS, "score", F.lit("semantic").alias("source"))


def semantic_candidates_k(top_k: int) -> int:
    """Vector candidates fetched before reranking to ``top_k``."""
    return max(3 * top_k, 30)
