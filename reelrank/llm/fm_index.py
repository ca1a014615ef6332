"""Removing long repeated word sequences with a compressed full-text index.

Pieces of text that share an anchor are indexed together: their words, in the
order given by the Burrows-Wheeler transform, lie in a wavelet matrix of packed
bits.  Backward search extends all windows of all pieces word by word to the left
and keeps, for each, the range of suffixes that start with what was matched so
far.  A range of one suffix is the window itself, so its search ends there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.repeats import WindowRule, removal_mask, repeated_spans, with_owner

SHARD_WORDS = 500_000


class WaveletMatrix:
    """Ranks of symbols in a sequence, from one packed bit per symbol and level."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.levels = []
        order = np.arange(symbols)
        for shift in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            bits = (sequence >> shift & 1).astype(bool)
            packed = np.zeros((len(bits) // 64 + 1) * 8, dtype=np.uint8)
            small = np.packbits(bits, bitorder="little")
            packed[: len(small)] = small
            words = packed.view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((shift, words, before, len(bits) - int(bits.sum())))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])
        self.base = self._walk(order, np.zeros(symbols, dtype=np.int64))

    def _walk(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for shift, words, before, zeros in self.levels:
            block, bit = place >> 6, (place & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(words[block] & ((np.uint64(1) << bit) - np.uint64(1)))
            place = np.where(symbol >> shift & 1, zeros + ones, place - ones)
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self._walk(symbol, place) - self.base[symbol]


class FMIndex:
    """Backward search over a sequence of symbols for patterns of up to ``depth`` symbols."""

    def __init__(self, sequence: np.ndarray, symbols: int, depth: int):
        ranks, step = sequence.astype(np.int64), 1
        while True:
            ahead = np.zeros(len(ranks), dtype=np.int64)
            ahead[:-step] = ranks[step:] + 1
            keys = ranks * (int(ranks.max()) + 2) + ahead
            self.suffixes = np.argsort(keys, kind="stable")
            keys = keys[self.suffixes]
            ranks = np.empty_like(ranks)
            ranks[self.suffixes] = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
            step *= 2
            if step >= min(depth, len(ranks)):
                break
        self.transform = WaveletMatrix(sequence[self.suffixes - 1], symbols)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=symbols))])

    def search(self, sequence: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows of the indexed sequence that occur more than once: their places in ``starts`` and suffix ranges."""
        which = np.arange(len(starts))
        low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), len(sequence), dtype=np.int64)
        for back in range(length - 1, -1, -1):
            symbol = sequence[starts[which] + back]
            low = self.first[symbol] + self.transform.rank(symbol, low)
            high = self.first[symbol] + self.transform.rank(symbol, high)
            again = high - low > 1
            which, low, high = which[again], low[again], high[again]
        return which, low, high


def _match_shard(pieces: list[tuple[int, int, int, np.ndarray]], length: int) -> pa.RecordBatch:
    """Spans of pieces covered by windows that a piece of a smaller doc_id holds as well."""
    owners, starts, stops = [], [], []
    if pieces:
        sizes = np.array([len(p[3]) for p in pieces])
        # Pieces are kept apart by symbol 0, which no window contains.
        offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
        words, numbers = np.unique(np.concatenate([p[3] for p in pieces]), return_inverse=True)
        piece = np.repeat(np.arange(len(pieces)), sizes + 1)
        sequence = np.zeros(offsets[-1], dtype=np.int64)
        within = np.arange(offsets[-1]) - offsets[piece]
        sequence[within < sizes[piece]] = numbers + 1
        windows = np.flatnonzero(within + length <= sizes[piece])
        index = FMIndex(sequence, len(words) + 1, length)
        which, low, high = index.search(sequence, windows, length)
        if len(which):
            docs = np.array([p[1] for p in pieces], dtype=np.int64)
            by_rank = np.append(docs[piece[index.suffixes]], np.iinfo(np.int64).max)
            # Ranges of different windows of one length never overlap.
            ranges, back = np.unique(low, return_inverse=True)
            ends = np.zeros(len(ranges), dtype=np.int64)
            ends[back] = high
            smallest = np.minimum.reduceat(by_rank, np.stack([ranges, ends], axis=1).ravel())[::2][back]
            hit = windows[which[smallest < docs[piece[windows[which]]]]]
            hit = np.sort(hit)
            if len(hit):
                new = np.flatnonzero(np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(piece[hit]) > 0)]))
                first, last = hit[new], hit[np.append(new[1:], len(hit)) - 1]
                own = piece[first]
                base = np.array([p[2] for p in pieces])[own] - offsets[own]
                owners, starts, stops = np.array([p[0] for p in pieces])[own], first + base, last + base + length
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (owners, starts, stops)], names=["owner", "start", "stop"])


def compare_edges(length: int):
    """Index pieces shard by shard; a shard holds all pieces of its anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, size, last = [], 0, None
        for batch in batches:
            for anchor, owner, doc_id, start, tokens in zip(*(batch.column(c).to_pylist() for c in ("anchor", "owner", "doc_id", "start", "tokens"))):
                if size >= SHARD_WORDS and anchor != last:
                    yield _match_shard(pieces, length)
                    pieces, size = [], 0
                pieces.append((owner, doc_id, start, np.frombuffer(tokens, dtype=np.uint64)))
                size += len(pieces[-1][3])
                last = anchor
        yield _match_shard(pieces, length)

    return run


def remove_repeats(docs: DataFrame, length: int = 50, anchor: int = 20) -> DataFrame:
    """Remove every word that lies in a window of ``length`` words which also starts in a document of smaller doc_id.

    Words are runs of bytes other than ASCII white space.  Returns one row per input row: doc_id, n_words,
    n_removed and kept_sha256 of the remaining words joined by one space.  The first document with a passage
    keeps it.  A null text has no words; rows that repeat a doc_id do not count against each other.
    """
    texts = with_owner(docs)
    spans = repeated_spans(texts, WindowRule(True, length, anchor, True), compare_edges(length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, digests = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans").to_pylist()):
                words = text.as_py().split()
                gone = removal_mask(found, len(words))
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                digests.append(hashlib.sha256(b" ".join(compress(words, ~gone) if found else words)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    joined = texts.join(spans, "owner", "left")
    return joined.select("doc_id", joined["text"].cast("binary").alias("text"), "spans").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")
