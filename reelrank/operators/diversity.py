"""Lists that are relevant but not all alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.topk import SCORE_DECIMALS

RELEVANCE, LIKENESS = 0.7, 0.3


def pick(scores: np.ndarray, vectors: np.ndarray, k: int, relevance: float = RELEVANCE, likeness: float = LIKENESS) -> list[tuple[int, float | None]]:
    """Fill a list place by place from candidates in order of rank: the place of each pick, and its likeness to those before it.

    Each place goes to the candidate with most ``relevance * score - likeness * cosine``, where the cosine is the greatest with any
    movie already in the list.  Rows of ``vectors`` have length one or are zero.
    """
    open_, nearest, picks = np.ones(len(scores), dtype=bool), np.full(len(scores), -np.inf), []
    while len(picks) < min(k, len(scores)):
        value = relevance * scores - (likeness * nearest if picks else 0)
        best = int(np.argmax(np.where(open_, np.round(value, SCORE_DECIMALS), -np.inf)))
        picks.append((best, float(nearest[best]) if picks else None))
        open_[best] = False
        nearest = np.maximum(nearest, vectors @ vectors[best])
    return picks


def _unit(rows: pd.Series) -> np.ndarray:
    size = max((len(v) for v in rows if v is not None), default=1)
    vectors = np.stack([np.zeros(size) if v is None else np.asarray(v, dtype=np.float64) for v in rows])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def diverse_lists(ranked: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Lists of ``k`` movies that weigh each candidate's score against its likeness to those already chosen.

    ``ranked`` has requestId, rank, movieId and score; ``vectors`` movieId and embedding.  A movie without a vector is like no other.  Returns
    requestId, rank, movieId, score, originalRank and similarity (null in the first place).  Each request's candidates, as many as
    its sources listed, meet in one task.
    """

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rank", ignore_index=True)
        picks = pick(rows["score"].to_numpy(), _unit(rows["embedding"]), k)
        chosen = rows.iloc[[i for i, _ in picks]]
        return pd.DataFrame({"requestId": chosen["requestId"].to_numpy(), "rank": np.arange(1, len(picks) + 1), "movieId": chosen["movieId"].to_numpy(),
                             "score": chosen["score"].to_numpy(), "originalRank": chosen["rank"].to_numpy(), "similarity": [s for _, s in picks]})

    rows = ranked.select("requestId", "rank", "movieId", "score").join(vectors.select("movieId", "embedding"), "movieId", "left")
    return rows.groupBy("requestId").applyInPandas(choose, "requestId bigint, rank int, movieId bigint, score double, originalRank int, similarity double").select(
        "requestId", "rank", "movieId", "score", "originalRank", F.nanvl("similarity", F.lit(None).cast("double")).alias("similarity"))
