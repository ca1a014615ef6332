"""Sparse cosine similarity between items, from a long (item, key, weight) table.

Both content similarity (key = term, weight = TF-IDF) and item-based
collaborative filtering (key = user, weight = normalised rating) are inner
products of unit vectors stored as long tables.  A join on the shared key would
emit a row for every key that two items share, far more than the tables
hold.  ``block_neighbors`` sends blocks of whole vectors to the tasks instead, and
only each seed's best items of a block leave them.  ``cosine_pairs`` is that join, for the few
items whose vectors are too long to be held whole; it is salted so that hot
keys do not land in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.blocks import ROW, STRETCH_ROWS, best_columns, best_partners
from reelrank.functions.joins import spread_join
from reelrank.functions.topk import score_key, top_k_per_group

# Products formed at a time, and the share of all pairs from which a key counts as common.
PRODUCTS = 1 << 22
COMMON_SHARE = 1 / 64
# Items of a block, entries of the stretch of items that one task reads, and the most entries of a vector that a task holds whole.
BLOCK_ITEMS = 2048
STRETCH_ENTRIES = 1 << 24
LONG_VECTOR = 1 << 18


def unit_rows(df: DataFrame, item: str, key: str, value: str) -> DataFrame:
    """Scale each item's vector to unit Euclidean length: (item, key, w)."""
    norms = df.groupBy(item).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("_norm"))
    return (
        df.join(norms, item)
        .where(F.col("_norm") > 0)
        .select(item, key, (F.col(value) / F.col("_norm")).alias("w"))
    )


def cosine_pairs(
    seeds: DataFrame,
    items: DataFrame,
    item: str,
    key: str,
    pair_budget: int = 500_000,
) -> DataFrame:
    """Positive-overlap cosine between seed vectors and item vectors.

    ``seeds`` and ``items`` are unit long tables ``(item, key, w)``.  Returns
    ``(seedId, movieId, score)`` for every pair sharing at least one key,
    the seed itself excluded.
    """
    left = seeds.select(F.col(item).alias("seedId"), key, F.col("w").alias("w1"))
    right = items.select(F.col(item).alias("movieId"), key, F.col("w").alias("w2"))
    joined = spread_join(left, right, [key], ["movieId"], pair_budget=pair_budget)
    return (
        joined.where(F.col("seedId") != F.col("movieId"))
        .groupBy("seedId", "movieId")
        .agg(F.sum(F.col("w1") * F.col("w2")).alias("score"))
    )


def _entries(frame: pd.DataFrame, column: str = "weights") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, key and weight of every entry of a block of vectors that is not 0, ordered by key."""
    rows = np.repeat(np.arange(len(frame)), frame["keys"].map(len))
    keys, weights = np.concatenate(frame["keys"].to_numpy()), np.concatenate(frame[column].to_numpy())
    order = np.argsort(keys, kind="stable")
    order = order[weights[order] != 0]
    return rows[order], keys[order], weights[order]


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of sorted keys, and where each begins (with the end of the last one)."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[starts], np.r_[starts, len(keys)]


def multiply(left: pd.DataFrame, right: pd.DataFrame, column: str = "weights") -> np.ndarray:
    """Inner products of all pairs of two blocks of sparse vectors (keys, weights).

    Keys that many pairs share are multiplied as a dense matrix, all others entry by entry.
    """
    (lr, lk, lw), (rr, rk, rw) = _entries(left, column), _entries(right, column)
    total = np.zeros((len(left), len(right)))
    if not len(lk) or not len(rk):
        return total
    (mine, at), (others, other_at) = _runs(lk), _runs(rk)
    place = np.minimum(np.searchsorted(others, mine), len(others) - 1)
    n_left = np.diff(at)
    n_right = np.where(others[place] == mine, np.diff(other_at)[place], 0)
    dense = n_left * n_right >= COMMON_SHARE * total.size
    if dense.any():
        common, sides = mine[dense], []
        for rows, keys, weights, n in ((lr, lk, lw, len(left)), (rr, rk, rw, len(right))):
            here = np.isin(keys, common)
            side = np.zeros((n, len(common)))
            side[rows[here], np.searchsorted(common, keys[here])] = weights[here]
            sides.append(side)
        total += sides[0] @ sides[1].T
    rare = np.repeat((n_right > 0) & ~dense, n_left)
    lr, lw = lr[rare], lw[rare]
    first, partners = (np.repeat(x, n_left)[rare] for x in (other_at[place], n_right))
    ends, flat = np.cumsum(partners), total.ravel()
    start = 0
    while start < len(lr):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PRODUCTS, "right")))
        n = partners[start:stop]
        entry = np.repeat(np.arange(start, stop), n)
        other = first[entry] + np.arange(len(entry)) - np.repeat(np.cumsum(n) - n, n)
        np.add.at(flat, lr[entry] * len(right) + rr[other], lw[entry] * rw[other])
        start = stop
    return total


def _block_best(k: int):
    def run(seeds: pd.DataFrame, items: pd.DataFrame, floor: np.ndarray) -> pd.DataFrame:
        scores = multiply(seeds, items)
        seed_ids, ids = seeds["id"].to_numpy(), items["id"].to_numpy()
        scores[(scores <= 0) | (seed_ids[:, None] == ids)] = -np.inf
        rows, cols = best_columns(scores, ids, k, floor)
        return pd.DataFrame({"seedId": seed_ids[rows], "movieId": ids[cols], "score": scores[rows, cols], ROW: rows})

    return run


def pair_products(left: pd.DataFrame, right: pd.DataFrame, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Inner products of the given pairs of rows of two blocks of sparse vectors; ``rows`` ascend."""
    products = np.zeros(len(rows))
    if not len(rows):
        return products
    known, place = np.unique(np.concatenate(right["keys"].to_numpy()), return_inverse=True)
    weights, lengths = np.concatenate(right["weights"].to_numpy()), right["keys"].map(len).to_numpy()
    begin, vector = np.cumsum(lengths) - lengths, np.zeros(len(known))
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    for start, stop in zip(starts, np.r_[starts[1:], len(rows)]):
        keys, own = left["keys"].iloc[rows[start]], left["weights"].iloc[rows[start]]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        here = known[at] == keys
        vector[at[here]] = own[here]
        n = lengths[cols[start:stop]]
        first = np.cumsum(n) - n
        entry = np.repeat(begin[cols[start:stop]] - first, n) + np.arange(n.sum())
        products[start:stop] = np.add.reduceat(vector[place[entry]] * weights[entry], first)
        vector[at[here]] = 0
    return products


def _block_shortlist(k: int):
    def run(seeds: pd.DataFrame, items: pd.DataFrame, floor: np.ndarray) -> pd.DataFrame:
        rough = multiply(seeds, items, "rough")
        seed_ids, ids = seeds["id"].to_numpy(), items["id"].to_numpy()
        rough[(rough <= 0) | (seed_ids[:, None] == ids)] = -np.inf
        rows, cols = best_columns(rough, ids, k, floor)
        return pd.DataFrame({"seedId": seed_ids[rows], "movieId": ids[cols], "score": pair_products(seeds, items, rows, cols),
                             "rough": rough[rows, cols], ROW: rows})

    return run


def whole_vectors(rows: DataFrame, item: str, key: str, *more: str) -> DataFrame:
    """One row per item: id, keys (64-bit hashes), weights and any further columns of its entries."""
    entry = F.struct(F.xxhash64(key).alias("k"), "w", *more)
    whole = rows.groupBy(F.col(item).alias("id")).agg(F.collect_list(entry).alias("e"))
    return whole.select("id", F.col("e.k").alias("keys"), F.col("e.w").alias("weights"), *[F.col(f"e.{c}").alias(c) for c in more])


def block_neighbors(
    seeds: DataFrame, items: DataFrame, item: str, key: str, k: int, block_rows: int = BLOCK_ITEMS, long_vector: int = LONG_VECTOR
) -> DataFrame:
    """Each seed's best items by inner product, at least the ``k`` best of all: (seedId, movieId, score), scores above 0.

    ``seeds`` and ``items`` are unit long tables ``(item, key, w)``.  Keys are compared by 64-bit hashes.  No task holds a vector of more
    than ``long_vector`` entries: the few items that have one meet the others in a join on the key.
    """
    return compare_vectors(seeds, items, item, key, _block_best(k), "seedId bigint, movieId bigint, score double", k, "score", (), block_rows, long_vector)


def shortlisted_neighbors(seeds: DataFrame, items: DataFrame, item: str, key: str, k: int, long_vector: int = LONG_VECTOR) -> DataFrame:
    """The ``k`` items with the best rough score per seed, with their exact inner products: (seedId, movieId, score).

    Both tables have a column ``rough`` besides ``(item, key, w)``: the weight with which an entry counts in rough scores, 0 if it is left out.
    """
    schema = "seedId bigint, movieId bigint, score double, rough double"
    found = compare_vectors(seeds, items, item, key, _block_shortlist(k), schema, k, "rough", ("rough",), long_vector=long_vector)
    best = top_k_per_group(found, ["seedId"], [score_key(F.coalesce("rough", "score")).desc(), F.col("movieId").asc()], k)
    return best.select("seedId", "movieId", "score")


def compare_vectors(
    seeds: DataFrame, items: DataFrame, item: str, key: str, compare, schema: str, k: int, score: str, more: Sequence[str] = (),
    block_rows: int = BLOCK_ITEMS, long_vector: int = LONG_VECTOR,
) -> DataFrame:
    """``best_partners`` of whole vectors, and all pairs with an item whose vector is long (only their ``score`` is given)."""
    sizes = items.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
    n, entries, longest = sizes.agg(F.count(F.lit(1)), F.sum("_n"), F.max("_n")).first()
    pairs = []
    if (longest or 0) > long_vector:
        long = sizes.where(F.col("_n") > long_vector).select(item)
        long_seeds, long_items = (side.join(long, item, "left_semi") for side in (seeds, items))
        pairs.append(cosine_pairs(long_seeds, items, item, key))
        seeds, rest = (side.join(long, item, "left_anti") for side in (seeds, items))
        pairs.append(cosine_pairs(long_items, seeds, item, key).select(F.col("movieId").alias("seedId"), F.col("seedId").alias("movieId"), "score"))
        items = rest
    stretch = min(STRETCH_ROWS, max(block_rows, STRETCH_ENTRIES * (n or 1) // (entries or 1)))
    found = best_partners(*[whole_vectors(side, item, key, *more) for side in (seeds, items)], compare, schema, k, score=score,
                          block_rows=block_rows, stretch_rows=stretch)
    for part in pairs:
        found = found.unionByName(part, allowMissingColumns=True)
    return found


def top_neighbors(
    pairs: DataFrame,
    seed_ids: DataFrame,
    candidates: DataFrame,
    k: int,
) -> DataFrame:
    """Top ``k`` neighbours per seed among all candidates, zero scores included.

    A dense ranking would list every candidate, unrelated ones at score 0.
    Only pairs with overlap are materialised; to fill short lists each seed
    is paired with the ``k + 1`` smallest candidate ids at score 0 (one of
    them may be the seed itself).  That id list is a one-row scalar subquery
    of bounded size, so no join against a replicated table is needed.
    Each seed's best pairs are taken first, so that only ``k`` rows per seed
    meet the padding.  Order: score descending (rounded), then id ascending.
    """
    order = [score_key("score").desc(), F.col("movieId").asc()]
    best = top_k_per_group(pairs, ["seedId"], order, k).select("seedId", "movieId", "score")
    lowest = (
        candidates.select(F.col("movieId"))
        .orderBy("movieId")
        .limit(k + 1)
        .agg(F.collect_list("movieId").alias("ids"))
        .scalar()
    )
    padding = seed_ids.select(
        F.col("seedId"), F.explode(lowest).alias("movieId")
    ).where(F.col("movieId") != F.col("seedId")).withColumn("score", F.lit(0.0))
    scored = (
        best.unionByName(padding)
        .groupBy("seedId", "movieId")
        .agg(F.max("score").alias("score"))
    )
    return top_k_per_group(scored, ["seedId"], order, k)
