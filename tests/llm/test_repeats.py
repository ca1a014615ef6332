"""Repeated bytes and words against a count of every window.  All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest

from reelrank.llm import fm_index, repeats, suffixes


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    words = [f"w{chance.randrange(3000)}" for _ in range(1500)]
    rows = []
    for i in range(80):
        parts = []
        for _ in range(chance.randrange(5)):
            at = chance.randrange(1400)
            parts += words[at : at + chance.randrange(20, 90)] + [f"u{chance.randrange(10**9)}"] * chance.randrange(3)
        rows.append((i, " ".join(parts)))
    return rows + [(100, None), (101, ""), (102, "a" * 900), (103, "b " * 400), (104, "é" * 150), (5, rows[5][1]), (105, "0" * 199)]


@pytest.fixture(params=[repeats.INDEXED_PIECES, 2, 0], ids=["indexed", "some spread", "all spread"])
def pieces_per_task(request, monkeypatch):
    monkeypatch.setattr(repeats, "INDEXED_PIECES", request.param)


def test_bytes(spark, texts, pieces_per_task):
    raw = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[j : j + 200] for _, b in raw for j in range(len(b) - 199))
    expected = []
    for i, b in raw:
        gone = bytearray(len(b))
        for j in range(len(b) - 199):
            if seen[b[j : j + 200]] > 1:
                gone[j : j + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(b, gone) if not g)
        expected.append((i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    assert sorted(tuple(r)[:5] for r in suffixes.remove_repeats(docs).collect()) == sorted(expected)


def test_words(spark, texts, pieces_per_task):
    split, first = [(i, (t or "").split()) for i, t in texts], {}
    for i, w in split:
        for j in range(len(w) - 49):
            first[tuple(w[j : j + 50])] = min(first.get(tuple(w[j : j + 50]), i), i)
    expected = []
    for i, w in split:
        gone = bytearray(len(w))
        for j in range(len(w) - 49):
            if first[tuple(w[j : j + 50])] < i:
                gone[j : j + 50] = b"\1" * 50
        kept = " ".join(word for word, g in zip(w, gone) if not g)
        expected.append((i, len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    assert sorted(tuple(r)[:4] for r in fm_index.remove_repeats(docs).collect()) == sorted(expected)


def test_suffix_arrays_find_matches_across_batches():
    import numpy as np

    arrays = suffixes.SuffixArrays()
    for batch in ([b"a", b"b"], [b"c"], [b"b"], [b"d", b"e", b"c"]):
        arrays.add(np.array(batch, dtype="S4"))
    assert arrays.repeated.tolist() == [False, True, True, True, False, False, True]
