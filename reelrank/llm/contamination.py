"""Finding benchmark passages in documents by latent semantic retrieval.

Short passages of all documents are TF-IDF vectors over hashed words.  A randomised
decomposition, summed up over the tasks in one pass, gives the directions in which
passages vary most.  In that small space each passage is compared with the passages
of the benchmark; the space is scaled so that every direction counts alike, because
otherwise a text's language outweighs its content.  Close passages are candidates.
The longest common subsequence of words, which tolerates inserted, dropped and
replaced words, and a check of the item's last sentence decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.arrays import LOWER, PUNCTUATION, byte_column, slices, span_hashes, split_words

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 48
# Words in more than this share of passages say little; passages are made of the others.
COMMON_SHARE = 1 / 150
PASSAGE = 8
STEP = 4
MIN_COSINE = 0.5
MIN_OVERLAP = 0.45
MIN_SHARED = 0.6
MIN_SHARED_WITH_ANSWER = 0.5
# Common words agree by chance, so more of them must.
MIN_SHARED_OF_ALL = 0.8
# An item with fewer rare words than this is searched by all of its words; each then weighs LEAST_WEIGHT at least.
RARE_WORDS = 5
LEAST_WEIGHT = 0.5
BLOCK_ITEMS = 1000
ROWS_PER_BLOCK = 1024
SLICE = 1 << 17
WIDE_SLICE = 1 << 20
FOUND = "doc_id bigint, item_id bigint, cosine double, shared double, answer double"


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all rows, lower-cased and without punctuation, and where each row begins."""
    data = LOWER[data]
    starts, ends, rows = split_words(data, offsets, PUNCTUATION)
    return span_hashes(data, starts, ends), rows


def bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)


def cuts(rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split the words of every row into stretches of ``size``: their starts, and the row of each."""
    parts = -(-np.diff(rows) // size)
    row = np.repeat(np.arange(len(parts)), parts)
    before = np.cumsum(parts) - parts
    return rows[row] + (np.arange(len(row)) - before[row]) * size, row


def content(words: np.ndarray, rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Only the words with a weight."""
    keep = weights[bucket(words)] > 0
    return words[keep], np.concatenate([[0], np.cumsum(keep)])[rows]


def stretch_sums(vectors: np.ndarray, buckets: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The sum of the vectors of all words in each stretch of at most ``size`` words.

    The last row of ``vectors`` must be zero; it fills up short stretches.
    """
    stops = np.append(starts[1:], len(buckets))
    padded = np.append(buckets.astype(np.int32), np.int32(len(vectors) - 1))
    total = vectors[padded[starts]]
    for ahead in range(1, size):
        total += vectors[padded[np.where(starts + ahead < stops, starts + ahead, len(buckets))]]
    return total


def with_zero(vectors: np.ndarray) -> np.ndarray:
    return np.vstack([vectors, np.zeros_like(vectors[:1])])


def passages_of(vectors: np.ndarray, buckets: np.ndarray, rows: np.ndarray, size: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors of stretches of ``size`` words, with the start and row of each.

    Whole passages begin at every STEP-th word.  Shorter ones, which are to hold a short item and nothing else, begin at every word.  A
    stretch with so few of the ``wanted`` words that no item can be in it is left out.
    """
    starts, row = cuts(rows, STEP if size == PASSAGE else 1)
    stops = np.minimum(starts + size, rows[row + 1])
    before = np.concatenate([[0], np.cumsum(wanted[buckets])])
    keep = before[stops] - before[starts] >= MIN_OVERLAP * min(size, len(buckets))
    starts, row, stops = starts[keep], row[keep], stops[keep]
    padded = np.append(buckets.astype(np.int32), np.int32(len(vectors) - 1))
    total = np.zeros((len(starts), vectors.shape[1]), dtype=vectors.dtype)
    for ahead in range(size):
        total += vectors[padded[np.where(starts + ahead < stops, starts + ahead, len(buckets))]]
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-12), starts, row


def _batches_of_words(batches: Iterator[pa.RecordBatch], weights: np.ndarray, size: int = SLICE) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        data, offsets = byte_column(batch.column("text"))
        for a, b in slices(offsets, size):
            yield batch, a, *content(*words_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]), weights)


def word_weights(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Inverse frequency of every word bucket over all documents, and the same with 0 for very common words."""
    every = np.ones(BUCKETS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for _, _, words, _ in _batches_of_words(batches, every):
            total += np.bincount(bucket(words), minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": total})

    counts = docs.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS)
    total[counts["bucket"]] = counts["n"]
    passages = total.sum() / PASSAGE
    rarity = np.log((passages + 21) / (np.minimum(total, passages) + 1))
    return rarity, np.where(total > max(20, COMMON_SHARE * passages), 0.0, rarity)


def latent_space(docs: DataFrame, weights: np.ndarray) -> np.ndarray:
    """A vector for each word bucket, such that passage vectors are sums over words and all directions vary alike.

    Every task multiplies its part of the passage matrix, and then its transpose, with the same random
    matrix.  The sums over all tasks determine the leading directions.
    """
    chance = np.random.default_rng(5).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)
    scaled = with_zero(chance * weights[:, None].astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, DIMENSIONS))
        for _, _, words, rows in _batches_of_words(batches, weights, WIDE_SLICE):
            if not len(words):
                continue
            buckets, (starts, _) = bucket(words), cuts(rows, PASSAGE)
            passages = stretch_sums(scaled, buckets, starts, PASSAGE)
            number = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
            order = np.argsort(buckets, kind="stable")
            sorted_buckets = buckets[order]
            first = np.flatnonzero(np.concatenate([[True], sorted_buckets[1:] != sorted_buckets[:-1]]))
            total[sorted_buckets[first]] += np.add.reduceat(passages[number[order]], first)
        yield from blocks(total)

    def blocks(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, BUCKETS, ROWS_PER_BLOCK):
            yield pa.RecordBatch.from_pydict({"block": [at], "sums": [total[at : at + ROWS_PER_BLOCK].astype(np.float32).tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, sums in zip(batch.column("block").to_pylist(), batch.column("sums")):
                total[at] = total.get(at, 0) + np.frombuffer(sums.as_py(), dtype=np.float32).astype(float)
        yield pa.RecordBatch.from_pydict({"block": pa.array(list(total), pa.int64()), "sums": pa.array([v.tobytes() for v in total.values()], pa.binary())})

    parts = docs.select("text").mapInArrow(run, "block bigint, sums binary").repartition(BUCKETS // ROWS_PER_BLOCK, "block").mapInArrow(add, "block bigint, sums binary")
    spread = np.zeros((BUCKETS, DIMENSIONS))
    for row in parts.collect():
        spread[row["block"] : row["block"] + ROWS_PER_BLOCK] = np.frombuffer(row["sums"]).reshape(-1, DIMENSIONS)
    spread *= weights[:, None]
    core = chance.T @ spread
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > max(values.max(), 1e-9) * 1e-9
    directions, sizes, _ = np.linalg.svd(spread @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return (weights[:, None] * directions / np.maximum(sizes, 1e-9)).astype(np.float32)


@dataclass
class Item:
    """A benchmark text: the words it is searched by, those of its last sentence, the share of them that must be found, and the
    length of the passages that are compared with it."""

    item_id: int
    words: np.ndarray
    answer: np.ndarray
    least: float
    passage: int

    @classmethod
    def read(cls, item_id: int, text: str, weights: np.ndarray, rare: bool) -> Item:
        hashed = lambda t: content(*words_of(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())])), weights)[0]
        sentences = [s for s in re.split(r"(?<=[.!?])\s+", text.strip()) if s]
        words, answer = hashed(text), hashed(sentences[-1] if sentences else "")
        return cls(item_id, words, answer, MIN_SHARED, PASSAGE) if rare else cls(item_id, words, answer, MIN_SHARED_OF_ALL, min(PASSAGE, len(words)))


def common_subsequence(words: np.ndarray, text: np.ndarray) -> float:
    """Length of the longest common subsequence as a share of ``words``, a whole column of the table per word at once."""
    if not len(words):
        return 0.0
    places: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(words)) - 1
    for word in text[np.isin(text, words)].tolist():
        hit = row & places[word]
        row = (row + hit | row - hit) & full
    return 1 - row.bit_count() / len(words)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, also reworded: doc_id, item_id, cosine, shared, answer.

    ``benchmark`` (item_id, text) is small and given; it is read whole and searched for in blocks.  ``shared`` is the share of the item's
    words found in order in one place of the document, ``answer`` the same for its last sentence.  One
    row per input row and item found; clean documents have none.  Null and empty texts, in either table,
    match nothing, nor do items without words.  Items with equal text are all reported.

    Items are found by their rarer words, which costs least.  Where an item has few of these, because it is short or because many
    documents hold it, a second search takes all words into account; then nearly all must be found, and all of an item of
    less than eight words.
    """
    given = benchmark.where(F.length("text") > 0).select("item_id", "text").collect()
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = docs.sparkSession.range(0).select(*[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in FOUND.split(", ")])
    if not given:
        return found
    rarity, weights = word_weights(texts)
    every = np.maximum(rarity, LEAST_WEIGHT)
    by_rare = [Item.read(r["item_id"], r["text"], weights, True) for r in given]
    by_all = [Item.read(r["item_id"], r["text"], every, False) for r in given]
    enough = [len(item.words) >= RARE_WORDS for item in by_rare]
    searches = [(weights, [i for i, good in zip(by_rare, enough) if good]), (every, [i for i, good in zip(by_all, enough) if not good and len(i.words)])]
    for used, items in searches:
        vectors = with_zero(latent_space(texts, used)) if items else None
        for at in range(0, len(items), BLOCK_ITEMS):
            found = found.unionByName(_search(texts, items[at : at + BLOCK_ITEMS], used, vectors))
    return found


def _search(texts: DataFrame, items: list[Item], weights: np.ndarray, vectors: np.ndarray) -> DataFrame:
    """Rows of FOUND for a block of items, by passages of the words that have a weight."""
    holds = np.zeros((len(items), BUCKETS), dtype=bool)
    for n, item in enumerate(items):
        holds[n, bucket(item.words)] = True
    queries = {}
    for size in sorted({item.passage for item in items}):
        # A short item lies in few passages of a document, so its own passages start at more places.
        parts = [(n, item.words[a : a + size]) for n, item in enumerate(items) if item.passage == size
                 for a in range(0, len(item.words), PASSAGE if len(item.words) > 2 * PASSAGE else PASSAGE // 4)
                 if a == 0 or len(item.words) - a >= 3 * PASSAGE // 4]
        sums = np.stack([vectors[bucket(words)].sum(axis=0) for _, words in parts])
        queries[size] = np.array([n for n, _ in parts]), sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    shared = texts.sparkSession.sparkContext.broadcast((vectors, queries, items, holds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, queries, items, holds = shared.value
        wanted_words = holds.any(axis=0)
        for batch, offset, words, rows in _batches_of_words(batches, weights):
            found: dict[tuple[int, int], tuple] = {}
            buckets = np.append(bucket(words), np.zeros(PASSAGE, np.uint16))
            for size, (of_item, wanted) in queries.items() if len(words) else ():
                passages, starts, row = passages_of(vectors, buckets[: len(words)], rows, size, wanted_words)
                for at in range(0, len(passages), 4096):
                    cosines = passages[at : at + 4096] @ wanted.T
                    passage, query = np.divmod(np.flatnonzero(cosines >= MIN_COSINE), len(wanted))
                    inside = holds[of_item[query][:, None], buckets[starts[at + passage][:, None] + np.arange(size)]]
                    for hit in np.flatnonzero(inside.sum(axis=1) >= MIN_OVERLAP * min(size, len(words))):
                        i, j = passage[hit], query[hit]
                        key = (int(row[at + i]), int(of_item[j]))
                        if key in found:
                            continue
                        item = items[key[1]]
                        reach = len(item.words) + 4 if size == PASSAGE else 0
                        near = words[max(rows[key[0]], starts[at + i] - reach) : min(rows[key[0] + 1], starts[at + i] + size + reach)]
                        whole = common_subsequence(item.words, near)
                        if size < PASSAGE:
                            if whole == 1:
                                found[key] = (float(cosines[i, j]), whole, common_subsequence(item.answer, near))
                        elif whole >= min(item.least, MIN_SHARED_WITH_ANSWER):
                            answer = common_subsequence(item.answer, near)
                            if whole >= item.least or item.least == MIN_SHARED and answer >= 0.9:
                                found[key] = (float(cosines[i, j]), whole, answer)
            docs_found = batch.column("doc_id").take(pa.array([r + offset for r, _ in found], pa.int64()))
            columns = list(zip(*found.values())) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [docs_found, pa.array([items[n].item_id for _, n in found], pa.int64()), *(pa.array(c, pa.float64()) for c in columns)],
                names=[c.split()[0] for c in FOUND.split(", ")])

    return texts.mapInArrow(run, FOUND)
