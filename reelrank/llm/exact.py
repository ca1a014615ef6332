"""Exact deduplication with a cuckoo-filter index over text digests.

Digests are dealt to buckets by their first bytes.  Each bucket keeps a cuckoo
filter of short fingerprints in front of its stored keys: a digest that misses
the filter is new and is inserted without touching the keys; a hit is verified
against the stored digest, because fingerprints may collide.  A full filter is
rebuilt at twice the size from the stored keys.  Withdrawn texts are deleted, so
the filter always describes the live keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLOTS = 4
MAX_KICKS = 200
INDEX_SCHEMA = "digest binary, keep_id bigint, group_size bigint"


class CuckooFilter:
    """Fingerprints of 16 bits in buckets of four slots; supports insertion, lookup and deletion."""

    def __init__(self, capacity: int):
        self.mask = (1 << max(4, int(capacity / (SLOTS * 0.85)).bit_length())) - 1
        self.slots = [[] for _ in range(self.mask + 1)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little")
        first = int.from_bytes(digest[10:18], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, place: int, mark: int) -> int:
        return (place ^ ((mark + 1) * 0x5BD1E995)) & self.mask

    def __contains__(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        return mark in self.slots[a] or mark in self.slots[b]

    def insert(self, digest: bytes) -> bool:
        """Add a digest; False means that the filter is full and must be rebuilt."""
        mark, place, other = self._places(digest)
        if len(self.slots[place]) >= SLOTS:
            place = other
        for kick in range(MAX_KICKS):
            slot = self.slots[place]
            if len(slot) < SLOTS:
                slot.append(mark)
                return True
            mark, slot[kick % SLOTS] = slot[kick % SLOTS], mark
            place = self._other(place, mark)
        return False

    def delete(self, digest: bytes) -> None:
        """Remove one copy of a digest that is in the filter."""
        mark, a, b = self._places(digest)
        self.slots[a if mark in self.slots[a] else b].remove(mark)


class DigestIndex:
    """The live keys of one bucket behind their cuckoo filter."""

    def __init__(self, capacity: int = 1024):
        self.keys: dict[bytes, list[int]] = {}
        self.filter = CuckooFilter(capacity)

    def add(self, digest: bytes, keep_id: int, count: int) -> None:
        if digest in self.filter and (entry := self.keys.get(digest)) is not None:
            entry[0] = max(entry[0], keep_id)
            entry[1] += count
            return
        self.keys[digest] = [keep_id, count]
        if not self.filter.insert(digest):
            self._grow()

    def remove(self, digest: bytes) -> None:
        if digest in self.filter and digest in self.keys:
            self.filter.delete(digest)
            del self.keys[digest]

    def _grow(self) -> None:
        size = 2 * SLOTS * (self.filter.mask + 1)
        while True:
            self.filter = CuckooFilter(size)
            if all(self.filter.insert(key) for key in self.keys):
                return
            size *= 2


def with_digest(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of the text with A-Z lower-cased; a null text counts as empty."""
    folded = F.translate(F.coalesce(F.col("text"), F.lit("")), UPPER, LOWER)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.unhex(F.sha2(folded, 256)).alias("digest"))


def _collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per digest and batch, so that a text with very many copies sends few rows to its bucket."""
    for batch in batches:
        if len(batch):
            rows = batch.groupby("digest", sort=False)["doc_id"].agg(["max", "size"]).reset_index()
            yield pd.DataFrame({"event": 2, "digest": rows["digest"], "keep_id": rows["max"], "group_size": rows["size"]})


def _index_bucket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    index = DigestIndex()
    for batch in batches:
        for event, digest, keep_id, count in zip(batch["event"], batch["digest"], batch["keep_id"], batch["group_size"]):
            if event == 1:
                index.remove(bytes(digest))
            else:
                index.add(bytes(digest), keep_id, count)
    keys = list(index.keys)
    for at in range(0, len(keys), 50_000):
        part = keys[at : at + 50_000]
        values = np.array([index.keys[k] for k in part], dtype=np.int64).reshape(-1, 2)
        yield pd.DataFrame({"digest": part, "keep_id": values[:, 0], "group_size": values[:, 1]})


def build_index(digests: DataFrame, stored: DataFrame | None = None, withdrawn: DataFrame | None = None,
                keys_per_bucket: int = 200_000) -> DataFrame:
    """Index rows (digest, keep_id, group_size) after loading, withdrawing and inserting, in that order.

    ``digests`` holds (doc_id, digest); ``stored`` an index from an earlier run; ``withdrawn``
    digests to delete from it.  ``keys_per_bucket`` bounds the memory of one task.
    """
    events = digests.mapInPandas(_collapse, f"event int, {INDEX_SCHEMA}")
    rows = digests.count()
    if stored is not None:
        rows += stored.count()
        events = events.unionByName(stored.select(F.lit(0).alias("event"), "digest", "keep_id", "group_size"))
    if withdrawn is not None:
        events = events.unionByName(withdrawn.select(
            F.lit(1).alias("event"), "digest", F.lit(0).cast("bigint").alias("keep_id"), F.lit(0).cast("bigint").alias("group_size")))
    parts = max(digests.sparkSession.sparkContext.defaultParallelism, -(-rows // keys_per_bucket))
    return (events.repartition(parts, "digest").sortWithinPartitions("event")
            .mapInPandas(_index_bucket, INDEX_SCHEMA))


def deduplicate(docs: DataFrame) -> DataFrame:
    """The fate of every document among documents of equal text; the largest doc_id stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per input row.  Null and
    empty texts are equal to each other.  Repeated rows count each time, and each repetition of
    the kept doc_id is marked kept.  Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    digests = with_digest(docs)
    repeated = build_index(digests).where("group_size > 1")
    return (digests.join(repeated, "digest", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
                    (F.col("doc_id") == F.coalesce("keep_id", "doc_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
