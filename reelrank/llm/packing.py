"""Packing token ids of documents into rows of one length for training.

Best-fit decreasing: pieces are placed from long to short, each into the open row
with the least room that still fits.  A segment tree over the possible amounts of
room finds that row in logarithmic time.  Documents longer than a row are split;
their pieces carry their offset, so every document can be put together again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.bpe import chunks

# The word split that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PACKED_SCHEMA = ("n_tokens int, doc_ids array<bigint>, doc_offsets array<bigint>, "
                 "cu_seqlens array<int>, input_ids binary, position_ids binary")
GOOD_FILL = 0.98
PACKED_CHARS = 4_000_000
# White space is encoded in runs of at most this length; the split of a text recurses over longer ones until it fails.
LONGEST_BLANK = 4096
LONG_BLANK = re.compile(rf"\s{{{LONGEST_BLANK}}}(?=\s)")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text, as 16-bit numbers."""
    cuts = [0, *(m.end() for m in LONG_BLANK.finditer(text)), len(text)] if len(text) > LONGEST_BLANK else [0, len(text)]
    parts = [encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip(cuts, cuts[1:])]
    return np.concatenate(parts).astype("<u2")


class RoomTree:
    """How many open rows have each amount of room, with the least sufficient room found in log time."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)

    def change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def least_from(self, size: int) -> int:
        """The least room of at least ``size``, or -1."""
        node = size + self.leaves
        if self.count[node]:
            return size
        while node > 1 and not (node % 2 == 0 and self.count[node + 1]):
            node >>= 1
        if node <= 1:
            return -1
        node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Assign pieces to rows of ``length``; returns the piece numbers of each row."""
    rows, open_rows, tree = [], [[] for _ in range(length + 1)], RoomTree(length)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[piece]
        room = tree.least_from(size)
        if room < 0:
            row, room = len(rows), length
            rows.append([])
        else:
            row = open_rows[room].pop()
            tree.change(room, -1)
        rows[row].append(piece)
        if room > size:
            open_rows[room - size].append(row)
            tree.change(room - size, 1)
    return rows


def pack(docs: DataFrame, vocabulary: str, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """Rows of ``length`` token ids, packed from all documents.

    ``vocabulary`` is the path of a rank file readable on every executor.  Each result row holds

    - ``input_ids``: ``length`` little-endian 16-bit ids, padded with ``pad_id`` after ``n_tokens``;
    - ``position_ids``: the same shape; positions start again at 0 with every segment;
    - ``cu_seqlens``: cumulative segment lengths, from 0 to ``n_tokens``;
    - ``doc_ids`` and ``doc_offsets``: of each segment, its document and the token at which it starts there.

    Every token of every document is in exactly one row.  Null and empty texts have no tokens and
    no segment.  A repeated doc_id gives a document for each row.  Rows are packed within a task, with
    almost empty rows carried on to the task's next texts, so nothing is shuffled.
    """

    def emit(pieces: list, rows: list[list[int]]) -> pd.DataFrame:
        out = []
        for row in rows:
            parts = [pieces[i] for i in row]
            ends = np.cumsum([0, *(len(p[2]) for p in parts)])
            ids, places = np.full(length, pad_id, "<u2"), np.zeros(length, "<u2")
            ids[: ends[-1]] = np.concatenate([p[2] for p in parts])
            places[: ends[-1]] = np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
            out.append((int(ends[-1]), [p[0] for p in parts], [p[1] for p in parts], ends.tolist(), ids.tobytes(), places.tobytes()))
        return pd.DataFrame(out, columns=[c.split()[0] for c in PACKED_SCHEMA.split(", ")])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, waiting = load_encoding(vocabulary), []
        for batch in batches:
            doc_ids, at = batch["doc_id"].tolist(), 0
            for part in chunks(batch["text"].fillna("").tolist(), PACKED_CHARS):
                pieces, waiting = waiting, []
                for doc_id, text in zip(doc_ids[at : at + len(part)], part):
                    ids = token_ids(encoding, text)
                    pieces += [(doc_id, i, ids[i : i + length]) for i in range(0, len(ids), length)]
                at += len(part)
                full = []
                for row in best_fit([len(p[2]) for p in pieces], length):
                    if sum(len(pieces[i][2]) for i in row) >= GOOD_FILL * length:
                        full.append(row)
                    else:
                        waiting += [pieces[i] for i in row]
                yield emit(pieces, full)
        yield emit(waiting, best_fit([len(p[2]) for p in waiting], length))

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(run, PACKED_SCHEMA)
