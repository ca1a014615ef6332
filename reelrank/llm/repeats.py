"""Finding which windows of a text also occur elsewhere, without comparing all pairs of texts.

A window is a fixed number of consecutive tokens (bytes or words).  Every window
picks one of its short runs of tokens as its anchor: the one with the smallest
hash.  Equal windows have equal anchors, so windows need to be compared only
with windows of the same anchor.  Neighbouring windows mostly share their anchor;
together they form a piece.

1. Each task cuts its texts into pieces and sends, of each different piece, only
   hashes.  Copies within the task are settled on the spot.
2. Sorted by anchor, a piece that occurs again is settled by its hash alone.
3. What is left are pieces that share their anchor with other, different pieces:
   the edges of repeated passages.  Their tokens are fetched, and an index of the
   caller's kind compares them.
4. An anchor with very many different pieces, such as one in a passage that a third of all texts hold, would
   be too much for one task.  The windows of its pieces are compared by hashes, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelrank.context import shared_dir
from reelrank.llm.arrays import (byte_column, byte_values, merge_spans, run_hashes, slices, span_hashes, split_words,
                                 stretch_hashes, window_min)

PIECES = "owner bigint, doc_id bigint, anchor bigint, piece bigint, start bigint, stop bigint, settled boolean"
EDGES = "anchor bigint, owner bigint, doc_id bigint, start bigint, settled boolean, tokens binary"
SPANS = "owner bigint, start bigint, stop bigint"
WINDOWS = "owner bigint, doc_id bigint, start bigint, window bigint"
# Different pieces of one anchor that an index compares in one task.
INDEXED_PIECES = 100_000


@dataclass(frozen=True)
class WindowRule:
    """What a window is.  ``earlier_only``: a window counts as repeated only if a smaller doc_id has it too."""

    words: bool
    length: int
    anchor: int
    earlier_only: bool

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One 64-bit value per token, and where the tokens of each row begin."""
        if not self.words:
            return byte_values(data), offsets
        starts, ends, rows = split_words(data, offsets)
        return span_hashes(data, starts, ends), rows


def cut_pieces(rule: WindowRule, values: np.ndarray, rows: np.ndarray) -> dict[str, np.ndarray]:
    """Pieces of all rows: row, start and stop (in tokens of the row), anchor hash and piece hash."""
    n = len(values) - rule.length + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return {"row": none, "start": none, "stop": none, "anchor": none, "piece": none}
    short = run_hashes(values, rule.anchor)
    order = (short & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(short), dtype=np.uint64)
    chosen = (window_min(order, rule.length - rule.anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[:n]
    inside = np.flatnonzero(np.arange(n) + rule.length <= rows[row + 1])
    if not len(inside):
        return {"row": none, "start": none, "stop": none, "anchor": none, "piece": none}
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (np.diff(inside) > 1) | (chosen[inside[1:]] != chosen[inside[:-1]]) | (row[inside[1:]] != row[inside[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(inside)) - 1
    start, stop = inside[first], inside[last] + rule.length
    piece = stretch_hashes(values, start, stop)
    base = rows[row[start]]
    return {"row": row[start], "start": start - base, "stop": stop - base,
            "anchor": short[chosen[start]].view(np.int64), "piece": piece.view(np.int64)}


def _pieces_of_batch(rule: WindowRule) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, offsets = byte_column(batch.column("text"))
            owner, doc_id = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("owner", "doc_id"))
            found = []
            for a, b in slices(offsets):
                part = cut_pieces(rule, *rule.tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
                part["row"] = part["row"] + a
                found.append(part)
            p = {k: np.concatenate([f[k] for f in found]) for k in found[0]}
            p["owner"], p["doc_id"] = owner[p["row"]], doc_id[p["row"]]
            order = np.lexsort((p["doc_id"], p["piece"], p["anchor"]))
            p = {k: v[order] for k, v in p.items()}
            same = (p["piece"][1:] == p["piece"][:-1]) & (p["anchor"][1:] == p["anchor"][:-1])
            first = np.flatnonzero(np.concatenate([[True], ~same])) if len(order) else order
            lead = np.repeat(first, np.diff(np.append(first, len(order))))
            if rule.earlier_only:
                settled = p["doc_id"] > p["doc_id"][lead]
                send = ~settled
            else:
                settled = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(order) else np.zeros(0, bool)
                send = np.zeros(len(order), bool)
                send[first] = True
            # Settled pieces need no partner any more: only their joined spans travel on, without an anchor.
            spans = merge_spans(p["owner"][settled], p["start"][settled], p["stop"][settled])
            m = len(spans[0])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([spans[0], p["owner"][send]])),
                pa.array(np.concatenate([np.zeros(m, np.int64), p["doc_id"][send]])),
                pa.array(np.concatenate([np.zeros(m, np.int64), p["anchor"][send]]), mask=np.arange(m + send.sum()) < m),
                pa.array(np.concatenate([np.zeros(m, np.int64), p["piece"][send]])),
                pa.array(np.concatenate([spans[1], p["start"][send]])),
                pa.array(np.concatenate([spans[2], p["stop"][send]])),
                pa.array(np.concatenate([np.ones(m, bool), settled[send]])),
            ], names=[c.split()[0] for c in PIECES.split(", ")])

    return run


def _fetch_tokens(rule: WindowRule) -> Callable:
    """Cut the wanted pieces out of their texts: bytes as they are, words as their 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_column(batch.column("text"))
            owners, wanted = batch.column("owner").to_pylist(), batch.column("wanted").to_pylist()
            for i, (owner, pieces) in enumerate(zip(owners, wanted)):
                text = data[offsets[i] : offsets[i + 1]]
                if rule.words:
                    text, _ = rule.tokens(text, np.array([0, len(text)]))
                yield pa.RecordBatch.from_arrays([
                    pa.array([p["anchor"] for p in pieces], pa.int64()), pa.array([owner] * len(pieces), pa.int64()),
                    pa.array([p["doc_id"] for p in pieces], pa.int64()), pa.array([p["start"] for p in pieces], pa.int64()),
                    pa.array([p["settled"] for p in pieces], pa.bool_()),
                    pa.array([text[p["start"] : p["stop"]].tobytes() for p in pieces], pa.binary()),
                ], names=[c.split()[0] for c in EDGES.split(", ")])

    return run


def _window_hashes(rule: WindowRule) -> Callable:
    """The hash of every window in the wanted pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_column(batch.column("text"))
            for i, (owner, pieces) in enumerate(zip(batch.column("owner").to_pylist(), batch.column("wanted").to_pylist())):
                text = data[offsets[i] : offsets[i + 1]]
                values, _ = rule.tokens(text, np.array([0, len(text)]))
                for p in pieces:
                    hashes = run_hashes(values[p["start"] : p["stop"]], rule.length)
                    every = np.ones(len(hashes), np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(owner * every), pa.array(p["doc_id"] * every), pa.array(p["start"] + np.arange(len(hashes))),
                                                      pa.array(hashes.view(np.int64))], names=[c.split()[0] for c in WINDOWS.split(", ")])

    return run


def _spread_windows(wanted_texts: DataFrame, rule: WindowRule) -> DataFrame:
    """Spans of repeated windows in the wanted pieces, found by counting equal hashes."""
    windows = wanted_texts.mapInArrow(_window_hashes(rule), WINDOWS)
    seen = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = windows.join(seen, "window")
    found = found.where("doc_id > first") if rule.earlier_only else found
    return found.select("owner", "start", (F.col("start") + rule.length).alias("stop"))


def with_owner(docs: DataFrame) -> DataFrame:
    """doc_id, text (null as empty) and ``owner``, a hash of both by which results find back to their text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    doc_id = F.col("doc_id").cast("bigint")
    return docs.select(doc_id.alias("doc_id"), text.alias("text"), F.xxhash64(doc_id, text).alias("owner"))


def repeated_spans(docs: DataFrame, rule: WindowRule, compare: Callable) -> DataFrame:
    """For each text its spans of tokens that are covered by repeated windows: owner, spans (array of start, stop).

    ``docs`` comes from ``with_owner``.  ``compare`` receives the edges (rows of ``EDGES``, sorted by
    anchor, all rows of an anchor in one task) and yields rows of ``SPANS``.
    """
    shared_dir(docs.sparkSession)
    same_anchor = W.partitionBy("route", "anchor")
    same_piece = W.partitionBy("route", "anchor", "piece")
    pieces = docs.mapInArrow(_pieces_of_batch(rule), PIECES).withColumn("route", F.coalesce("anchor", "owner"))
    if rule.earlier_only:
        settled = F.col("settled") | (F.col("doc_id") > F.min("doc_id").over(same_piece))
        needed = ~F.col("settled")
    else:
        ordered = same_anchor.orderBy("piece")
        again = F.coalesce(F.col("piece") == F.lag("piece").over(ordered), F.lit(False))
        settled = F.col("settled") | again | F.coalesce(F.col("piece") == F.lead("piece").over(ordered), F.lit(False))
        pieces = pieces.withColumn("again", F.col("anchor").isNotNull() & again)
        needed = ~F.col("again")
    known = (pieces.withColumn("mixed", F.col("anchor").isNotNull() & (F.min("piece").over(same_anchor) != F.max("piece").over(same_anchor)))
             .withColumn("settled", F.col("anchor").isNull() | settled)
             .withColumn("needed", F.col("mixed") & needed)
             .where("settled or needed")
             .select("owner", "doc_id", "anchor", "start", "stop", "settled", "needed")
             .checkpoint())

    def texts_of(pieces: DataFrame) -> DataFrame:
        wanted = pieces.groupBy("owner").agg(F.collect_list(F.struct("anchor", "doc_id", "start", "stop", "settled")).alias("wanted"))
        return docs.join(wanted, "owner").select("owner", "text", "wanted")

    needed = known.where("needed")
    crowded = needed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > INDEXED_PIECES).select("anchor").checkpoint()
    some = not crowded.isEmpty()
    indexed = needed.join(crowded, "anchor", "left_anti") if some else needed
    edges = (texts_of(indexed).mapInArrow(_fetch_tokens(rule), EDGES)
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, SPANS))
    if some:
        edges = edges.unionByName(_spread_windows(texts_of(needed.join(crowded, "anchor", "left_semi")), rule))
    return (known.where("settled").select("owner", "start", "stop").unionByName(edges)
            .groupBy("owner").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))


def removal_mask(spans: list | None, size: int) -> np.ndarray:
    """Which of ``size`` tokens the spans cover."""
    change = np.zeros(size + 1, dtype=np.int32)
    if spans:
        np.add.at(change, [s["start"] for s in spans], 1)
        np.add.at(change, [s["stop"] for s in spans], -1)
    return np.cumsum(change[:-1]) > 0
