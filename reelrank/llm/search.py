"""Ranking all documents for a set of queries by the words they share.

Each document folds the impacts of its terms into a short hashed sketch that keeps the greatest
impact per place.  Looking a query's terms up in the sketch therefore never gives less than the
document's true score.  All queries of a block are looked up in the sketches of many documents
at once.  Documents are then scored exactly in descending order of that bound, until it
falls below the score of the last document in the query's list.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelrank.functions.topk import top_k_per_group
from reelrank.llm.arrays import LOWER, PUNCTUATION, byte_column, slices, span_hashes, split_words

BLOCK_ITEMS = 256
BLOCK_TERMS = 8192
SLICE = 1 << 20
# Places of a sketch per distinct term.
SPARSENESS = 4
LOOKUPS = 1 << 20
STEP = 32


@dataclass
class Terms:
    """The distinct terms of some documents: for each its document, hash and number of occurrences; and documents' lengths."""

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray
    length: np.ndarray


def _hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, rows = split_words(data, offsets, PUNCTUATION)
    return span_hashes(data, starts, ends), rows


def _stretches(data: np.ndarray) -> Iterator[np.ndarray]:
    """A long text in stretches of about SLICE bytes that end between terms."""
    at = 0
    while at < len(data):
        stop = at + SLICE
        while stop < len(data) and not PUNCTUATION[data[stop : stop + SLICE]].any():
            stop += SLICE
        if stop < len(data):
            stop += int(np.argmax(PUNCTUATION[data[stop : stop + SLICE]]))
        yield data[at:stop]
        at = stop


def read_terms(column: pa.Array) -> Iterator[tuple[int, Terms]]:
    """The terms of a column of texts, some texts at a time: the number of the first text, and its and the next ones' terms."""
    data, offsets = byte_column(column)
    for a, b in slices(offsets, SLICE):
        part = data[offsets[a] : offsets[b]]
        if len(part) > SLICE:
            found = [np.unique(_hashes(s, np.array([0, len(s)]))[0], return_counts=True) for s in _stretches(part)]
            term, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
            count = np.zeros(len(term), np.int64)
            np.add.at(count, place, np.concatenate([f[1] for f in found]))
            yield a, Terms(np.zeros(len(term), np.int64), term, count, np.array([count.sum()]))
            continue
        words, rows = _hashes(part, offsets[a : b + 1] - offsets[a])
        row = np.repeat(np.arange(b - a), np.diff(rows))
        order = np.lexsort((words, row))
        words, row = words[order], row[order]
        first = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (row[1:] != row[:-1])])) if len(words) else order
        yield a, Terms(row[first], words[first], np.diff(np.append(first, len(words))), np.diff(rows))


@dataclass
class Queries:
    """A block of queries: their ids, the sorted terms of all of them, and how often each query holds each term."""

    ids: list[int]
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, block: list[tuple[int, dict[int, int]]]) -> Queries:
        terms = np.unique(np.array([t for _, found in block for t in found], dtype=np.uint64))
        counts = np.zeros((len(terms), len(block)))
        for column, (_, found) in enumerate(block):
            counts[np.searchsorted(terms, np.array(list(found), np.uint64)), column] = list(found.values())
        return cls([i for i, _ in block], terms, counts)

    def places(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the given terms some query holds, and their places among the queries' terms."""
        place = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[place] == found)
        return known, place[known]


def query_blocks(items: Iterator[Row]) -> Iterator[Queries]:
    """Queries with at least one term, in blocks of a bounded number of queries and (but for a single longer query) of terms."""
    block: list[tuple[int, dict[int, int]]] = []
    for item in items:
        text = np.frombuffer((item["text"] or "").encode(), np.uint8)
        found = Counter(_hashes(text, np.array([0, len(text)]))[0].tolist())
        if not found:
            continue
        if block and (len(block) == BLOCK_ITEMS or sum(len(f) for _, f in block) + len(found) > BLOCK_TERMS):
            yield Queries.read(block)
            block = []
        block.append((item["item_id"], found))
    if block:
        yield Queries.read(block)


def _weights(docs: DataFrame, queries: Queries) -> tuple[np.ndarray, int, int]:
    """The weight of each query term, the number of documents with terms, and the number of all their terms."""
    size = len(queries.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            for _, terms in read_terms(batch.column("text")):
                total[:size] += np.bincount(queries.places(terms.term)[1], minlength=size)
                total[size:] += np.count_nonzero(terms.length), terms.length.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": used, "n": total[used]})

    total = [0] * (size + 2)
    for row in docs.select("text").mapInArrow(run, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).collect():
        total[row["place"]] = row["n"]
    documents, length = total[size:]
    return np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in total[:size]], dtype=np.int64), documents, length


class BestLists:
    """The best documents of each query so far."""

    def __init__(self, queries: int, top: int) -> None:
        self.top = top
        self.lists = [np.zeros((0, 2), np.int64)] * queries
        # The score that a further document needs; one equal to the last in the list may still win by its id.
        self.needed = np.ones(queries)

    def add(self, query: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        rows = np.concatenate([self.lists[query], np.stack([doc_ids, scores], axis=1)[scores > 0]])
        self.lists[query] = rows = rows[np.lexsort((rows[:, 0], -rows[:, 1]))][: self.top]
        if len(rows) == self.top:
            self.needed[query] = rows[-1, 1]


def sketches(terms: Terms, impacts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sketches of all documents one after another, where each begins, and its size less one (sizes are powers of two)."""
    distinct = np.bincount(terms.row, minlength=len(terms.length))
    sizes = 1 << np.ceil(np.log2(np.maximum(SPARSENESS * distinct, 16))).astype(np.int64)
    starts, masks = np.cumsum(sizes) - sizes, (sizes - 1).astype(np.uint64)
    table = np.zeros(int(sizes.sum()))
    np.maximum.at(table, starts[terms.row] + (terms.term & masks[terms.row]).astype(np.int64), impacts)
    return table, starts, masks


def _search(queries: Queries, weights: np.ndarray, documents: int, length: int, top: int):
    size, members = len(queries.terms), [np.flatnonzero(c) for c in queries.counts.T]
    factors = queries.counts * weights[:, None]

    def score(best: BestLists, doc_ids: np.ndarray, terms: Terms) -> None:
        # Documents of any length are compared alike: their length relative to the mean enters in hundredths.
        relative = 75 + 25 * terms.length * documents // length
        impacts = 1_000_000_000 * terms.count // (1000 * terms.count + 12 * relative[terms.row])
        table, starts, masks = sketches(terms, impacts)
        known, place = queries.places(terms.term)
        codes, gains = terms.row[known] * size + place, impacts[known]
        step = max(1, LOOKUPS // size)
        for at in range(0, len(doc_ids), step):
            spots = (queries.terms[None, :] & masks[at : at + step, None]).astype(np.int64) + starts[at : at + step, None]
            bounds = table[spots] @ factors
            for query in np.flatnonzero((bounds >= best.needed).any(axis=0)):
                order = np.argsort(-bounds[:, query], kind="stable")
                for a in range(0, len(order), STEP):
                    rows = order[a : a + STEP]
                    rows = rows[bounds[rows, query] >= best.needed[query]]
                    if not len(rows):
                        break
                    wanted = (at + rows)[:, None] * size + members[query]
                    found = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
                    exact = np.where(codes[found] == wanted, gains[found], 0) @ factors[members[query], query].astype(np.int64) if len(codes) else np.zeros(len(rows), np.int64)
                    best.add(query, doc_ids[at + rows], exact)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestLists(len(queries.ids), top)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, terms in read_terms(batch.column("text")):
                score(best, doc_ids[first : first + len(terms.length)], terms)
        for item_id, rows in zip(queries.ids, best.lists):
            yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(rows), pa.int64()), pa.array(rows[:, 0]), pa.array(rows[:, 1])],
                                             names=["item_id", "doc_id", "score"])

    return run


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents for each item by shared words: item_id, rank, doc_id, score.

    Terms are runs of letters and digits (all characters outside ASCII count as letters), A-Z in lower case.  Rare terms
    weigh more, repeats within a document ever less, and long documents need more of them.  Equal scores are ranked by
    doc_id; only scores above 0 are listed.  Null and empty texts, of either table, match nothing; rows without an id take no part.
    An item given twice with one text is answered once; repeated documents are each ranked.  Items are read in blocks of bounded size; each block
    reads the documents twice.  Texts over a megabyte are read in stretches.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    given = items.where("item_id is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    found = docs.sparkSession.range(0).selectExpr("id as item_id", "id as doc_id", "id as score")
    for queries in query_blocks(given.toLocalIterator()):
        weights, documents, length = _weights(docs, queries)
        if documents:
            found = found.unionByName(docs.mapInArrow(_search(queries, weights, documents, length, top), "item_id bigint, doc_id bigint, score bigint"))
    return top_k_per_group(found, ["item_id"], [F.desc("score"), F.col("doc_id")], top).select("item_id", "rank", "doc_id", "score")
