"""Mining hard negatives: rows of another label that are nearly as close to an anchor as a row of its own label.

Anchors are searched for in all rows by threshold joins.  The rows of a task are indexed by groups of dimensions; a
row leaves out the last dimensions when their norm is too small to lift any score to the threshold.  Going
through the index adds up partial scores, and rows that cannot reach the threshold with what remains are
dropped.  The threshold starts high and falls until every list is full or no lower score counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.context import shared_dir
from reelrank.functions.topk import top_k_per_group

SCALE = 256
GROUP = 8
# Anchors that go to all tasks together, and how many of them, and of the rows, are compared at a time.
BLOCK_ANCHORS = 8192
TILE = 1024
FALL = 0.85
FALLS = 12


def whole_numbers(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers, 1/256 each, rounded down."""
    return np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, size)


def rest_norms(rows: np.ndarray) -> np.ndarray:
    """For each row the norm of what follows after each group of dimensions; the first column is the norm of all."""
    squares = np.add.reduceat(rows * rows, np.arange(0, rows.shape[1], GROUP), axis=1)
    return np.sqrt(np.hstack([np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(rows), 1))]))


def threshold_join(rows: np.ndarray, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (row, anchor) whose inner product is at least the anchor's threshold, with that product."""
    left, others = rest_norms(rows), rest_norms(anchors)
    groups = left.shape[1] - 1
    # A group is indexed for a row unless it and all later ones together stay below every threshold.
    reach = np.stack([left[:, g] * np.max(others[:, g]) for g in range(groups)], axis=1)
    indexed = reach >= least.min() - 1
    scores, alive = np.zeros((len(rows), len(anchors))), np.ones(len(rows), dtype=bool)
    for g in range(groups):
        listed = np.flatnonzero(alive & indexed[:, g])
        if not len(listed):
            break
        dimensions = slice(g * GROUP, (g + 1) * GROUP)
        scores[listed] += rows[listed, dimensions] @ anchors[:, dimensions].T
        alive[listed] = (scores[listed] + left[listed, g + 1, None] * others[:, g + 1] >= least - 1).any(axis=1)
    found = np.flatnonzero(alive & indexed[:, 0])
    # Candidates get the dimensions that the index left out.
    for g in range(groups):
        short = found[~indexed[found, g]]
        if len(short):
            dimensions = slice(g * GROUP, (g + 1) * GROUP)
            scores[short] += rows[short, dimensions] @ anchors[:, dimensions].T
    row, anchor = np.nonzero(scores[found] >= least)
    return found[row], anchor, scores[found[row], anchor]


@dataclass
class Lists:
    """For each anchor one or more lists of its best rows, each with a least and a greatest score that counts.

    ``found`` has a row (anchor, place of the list, score, id) for each entry, in order.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray
    caps: np.ndarray
    size: int
    same_label: bool
    found: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.found = np.zeros((0, 4), np.int64)

    def needed(self) -> np.ndarray:
        """The score that a further row needs to enter each list."""
        needed = self.floors.copy()
        anchor, place = self.found[:, 0], self.found[:, 1]
        last = np.concatenate([(anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1]), [True]]) if len(anchor) else np.zeros(0, bool)
        counts = np.zeros(needed.shape, np.int64)
        np.add.at(counts, (anchor, place), 1)
        full = last & (counts[anchor, place] == self.size)
        needed[anchor[full], place[full]] = self.found[full, 2]
        return needed

    def fill(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        """Compare all anchors with some rows, from high thresholds to low ones."""
        top = np.minimum(self.caps, (np.linalg.norm(self.vectors, axis=1) * np.linalg.norm(rows, axis=1).max() + 1)[:, None])
        before = np.full(len(self.ids), np.inf)
        for fall in range(1, FALLS + 1):
            needed = self.needed()
            # Lists with no possible score (cap below floor) never ask for more.
            lowest = np.where(needed <= self.caps, needed, np.inf).min(axis=1)
            start = np.where(top > 0, top * FALL**fall, -np.inf).min(axis=1) if fall < FALLS else lowest
            least = np.maximum(lowest, start)
            todo = np.flatnonzero(least < before)
            if not len(todo):
                break
            for a in range(0, len(todo), TILE):
                part = todo[a : a + TILE]
                row, anchor, score = threshold_join(rows, self.vectors[part], least[part])
                new = score < before[part][anchor]
                self._add(part[anchor[new]], ids[row[new]], labels[row[new]], score[new])
            before[todo] = least[todo]

    def _add(self, anchor: np.ndarray, ids: np.ndarray, labels: np.ndarray, score: np.ndarray) -> None:
        fits = ((labels == self.labels[anchor]) == self.same_label) & (ids != self.ids[anchor])
        anchor, ids, score = anchor[fits], ids[fits], score[fits].astype(np.int64)
        rows = [self.found]
        for place in range(self.floors.shape[1]):
            inside = (score >= self.floors[anchor, place]) & (score <= self.caps[anchor, place])
            rows.append(np.stack([anchor[inside], np.full(inside.sum(), place), score[inside], ids[inside]], axis=1))
        rows = np.concatenate(rows)
        rows = rows[np.lexsort((rows[:, 3], -rows[:, 2], rows[:, 1], rows[:, 0]))]
        new = np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]) if len(rows) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        number = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
        self.found = rows[number < self.size]


def _search(make, size: int):
    """Fill the lists that ``make`` gives from all rows of a task: anchor and place of the list, and the rows in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = make()
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            rows = whole_numbers(batch.column("embedding"), size)
            for a in range(0, len(rows), TILE):
                lists.fill(ids[a : a + TILE], labels[a : a + TILE], rows[a : a + TILE])
        anchor, place, score, found = lists.found.T
        yield pa.RecordBatch.from_arrays([pa.array(lists.ids[anchor]), pa.array(place), pa.array(score), pa.array(found)],
                                         names=["anchor_id", "place", "score", "vec_id"])

    return run


FOUND = "anchor_id bigint, place bigint, score bigint, vec_id bigint"


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of other labels that are not closer.

    ``vectors``: vec_id, embedding, label.  Scores are inner products of vectors in whole 256ths; a negative needs at least
    ``least_percent`` of the positive's score and at most all of it.  Equal scores are ranked by vec_id.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score; an anchor without such rows has none.  Rows with a null id or label, or a vector that
    is null, holds a null, NaN or infinity, or differs in length from most, take no part.  A repeated row counts again.

    Anchors go to all tasks in blocks of bounded size, and every block reads the rows twice, without a shuffle of
    vectors.  Scores are exact up to 2**53.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    size = usable.where(F.size("embedding") > 0).agg(F.mode(F.size("embedding"), True)).first()[0] or 1
    rows = usable.where(F.size("embedding") == size).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), "embedding", is_anchor.alias("is_anchor"))
    anchors = rows.where("is_anchor").drop("is_anchor").dropDuplicates(["vec_id"]).checkpoint()
    rows = rows.drop("is_anchor")
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    result = spark.range(0).selectExpr("id as anchor_id", "id as positive_id", "id as negative_id", "id as positive_score", "id as negative_score")
    for block in range(blocks):
        given = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if given.num_rows:
            result = result.unionByName(_negatives_of_block(rows, given, size, positives, negatives, least_percent))
    order = [F.desc("negative_score"), F.col("negative_id")]
    return top_k_per_group(result, ["anchor_id", "positive_id", "positive_score"], order, negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _negatives_of_block(rows: DataFrame, given: pa.Table, size: int, positives: int, negatives: int, least_percent: int) -> DataFrame:
    ids, labels = given["vec_id"].to_numpy(), given["label"].to_numpy()
    vectors = whole_numbers(given["embedding"].combine_chunks(), size)
    infinite = np.full((len(ids), 1), np.inf)
    close = rows.mapInArrow(_search(lambda: Lists(ids, labels, vectors, -infinite, infinite, positives, True), size), FOUND)
    close = top_k_per_group(close, ["anchor_id"], [F.desc("score"), F.col("vec_id")], positives).toPandas()

    number = {anchor: i for i, anchor in enumerate(ids.tolist())}
    at, place = close["anchor_id"].map(number).to_numpy(np.int64), close["rank"].to_numpy() - 1
    caps, floors, chosen = np.full((len(ids), positives), -np.inf), np.full((len(ids), positives), np.inf), np.zeros((len(ids), positives), np.int64)
    caps[at, place], chosen[at, place] = close["score"], close["vec_id"]
    floors[at, place] = -(-least_percent * close["score"] // 100)
    hard = rows.mapInArrow(_search(lambda: Lists(ids, labels, vectors, floors, caps, negatives, False), size), FOUND)
    pairs = rows.sparkSession.createDataFrame(close.assign(place=place)[["anchor_id", "place", "vec_id", "score"]].astype("int64")).toDF(
        "anchor_id", "place", "positive_id", "positive_score")
    return hard.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(F.broadcast(pairs), ["anchor_id", "place"]).drop("place")
