"""Removing long repeated byte strings with a logarithmic family of suffix arrays.

Texts arrive in batches.  A new batch gets a suffix array of its own, which is
merge-scanned against the arrays of earlier batches: suffixes that lie side by
side and agree for the whole window length are long matches.  Arrays of about the
same size are merged, so that n suffixes lie in at most log n arrays and each
suffix is moved log n times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.arrays import byte_column, byte_values, run_hashes
from reelrank.llm.repeats import WindowRule, removal_mask, repeated_spans, with_owner

PREFIX = 16
BATCH_BYTES = 4 << 20


def suffix_keys(data: np.ndarray, length: int) -> np.ndarray:
    """A sort key for each suffix of at least ``length`` bytes: its first bytes, then a hash of its first ``length`` bytes.

    Keys are equal exactly if suffixes agree for ``length`` bytes.
    """
    hashes = run_hashes(byte_values(data), length)
    keys = np.empty((len(hashes), PREFIX + 8), dtype=np.uint8)
    keys[:, :PREFIX] = np.lib.stride_tricks.sliding_window_view(data, PREFIX)[: len(hashes)]
    keys[:, PREFIX:] = hashes[:, None].view(np.uint8)
    return keys.view(f"S{PREFIX + 8}").ravel()


class SuffixArrays:
    """Sorted suffix keys of all batches so far, in arrays of geometrically growing size."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(0, dtype=bool)

    def _merge(self, a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
        """One sorted array of both; suffixes that turn out equal are marked as repeated."""
        keys, ids = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
        order = np.argsort(keys, kind="stable")
        keys, ids = keys[order], ids[order]
        equal = np.flatnonzero(keys[1:] == keys[:-1])
        self.repeated[ids[equal]] = True
        self.repeated[ids[equal + 1]] = True
        return keys, ids

    def add(self, keys: np.ndarray) -> None:
        """Sort a batch of suffixes, scan it against every level, then merge levels of similar size."""
        ids = np.arange(len(self.repeated), len(self.repeated) + len(keys))
        self.repeated = np.concatenate([self.repeated, np.zeros(len(keys), dtype=bool)])
        new = self._merge((keys, ids), (keys[:0], ids[:0]))
        while self.levels and len(self.levels[-1][0]) <= 2 * len(new[0]):
            new = self._merge(self.levels.pop(), new)
        for level in self.levels:
            self._merge(level, new)
        self.levels.append(new)


def compare_edges(length: int):
    """Find repeated windows among pieces that share an anchor."""

    def finish(arrays: SuffixArrays, pieces: list) -> pa.RecordBatch:
        owners, starts, stops, at = [], [], [], 0
        for owner, start, settled, count in pieces:
            hit = np.flatnonzero(arrays.repeated[at : at + count])
            at += count
            if len(hit) and not settled:
                cut = np.flatnonzero(np.diff(hit) > 1)
                first, last = hit[np.append(0, cut + 1)], hit[np.append(cut, len(hit) - 1)]
                owners += [owner] * len(first)
                starts += (first + start).tolist()
                stops += (last + start + length).tolist()
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (owners, starts, stops)], names=["owner", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, pieces, waiting, size, last = SuffixArrays(), [], [], 0, None
        for batch in batches:
            data, offsets = byte_column(batch.column("tokens"))
            rows = zip(*(batch.column(c).to_pylist() for c in ("anchor", "owner", "start", "settled")))
            for i, (anchor, owner, start, settled) in enumerate(rows):
                if size >= BATCH_BYTES:
                    arrays.add(np.concatenate(waiting))
                    waiting, size = [], 0
                    if anchor != last:
                        yield finish(arrays, pieces)
                        arrays, pieces = SuffixArrays(), []
                keys = suffix_keys(data[offsets[i] : offsets[i + 1]], length)
                waiting.append(keys)
                size += keys.nbytes
                pieces.append((owner, start, settled, len(keys)))
                last = anchor
        if waiting:
            arrays.add(np.concatenate(waiting))
        yield finish(arrays, pieces)

    return run


def remove_repeats(docs: DataFrame, length: int = 200, anchor: int = 60) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts elsewhere, in any text.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 of the remaining bytes.  All copies go, the first one too.  Null counts as an empty text;
    texts shorter than ``length`` stay whole; a repeated row is a copy like any other.
    """
    texts = with_owner(docs)
    spans = repeated_spans(texts, WindowRule(False, length, anchor, False), compare_edges(length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_column(batch.column("text"))
            rows = []
            for i, found in enumerate(batch.column("spans").to_pylist()):
                text = data[offsets[i] : offsets[i + 1]]
                gone = removal_mask(found, len(text))
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(text), int(gone.sum()), runs, hashlib.sha256(text[~gone].tobytes()).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return texts.join(spans, "owner", "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
