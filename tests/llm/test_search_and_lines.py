"""Shared lines, lexical search and hard negatives against plain versions.  All texts and vectors are made up for the tests."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import lines, negatives, search

BLANKS = " \t\n\x0b\f\r"
DOCS = "doc_id long, text string, line string, n long, item_id string, place int"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in enumerate(texts)], DOCS).repartition(3)


def without_lines(texts, least):
    keys = [[lower(line).strip(BLANKS) for line in (t or "").split("\n")] for t in texts]
    often = Counter(k for found in keys for k in set(found))
    kept = [[line for line, k in zip((t or "").split("\n"), found) if not k or often[k] < least] for t, found in zip(texts, keys)]
    return [(i, "\n".join(k), len(f), len(f) - len(k)) for i, (k, f) in enumerate(zip(kept, keys))]


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(4)
    common = ["Menu", " all rights reserved\t", "ÉCOLE", "école", "", "  ", "\x0bhome\r", " home"]
    rows = ["\n".join(chance.choice(common + [f"line {chance.randrange(40)}", f"LINE {chance.randrange(40)} "]) for _ in range(chance.randrange(12))) for _ in range(120)]
    return rows + [None, "", "\n", "\n\n", "menu\n" * 3000 + "end", "x" * 100_000]


@pytest.mark.parametrize("share", [lines.BROADCAST_SHARE, 0.02, 1])
def test_shared_lines(spark, texts, share, monkeypatch):
    monkeypatch.setattr(lines, "BROADCAST_SHARE", share)
    found = lines.remove_common_lines(docs_of(spark, texts), min_documents=5)
    assert sorted(map(tuple, found.collect())) == without_lines(texts, 5)


def test_runs_of_many_batches_count_like_one(spark, texts, tmp_path):
    index, docs = lines.LineIndex(spark, f"{tmp_path}/runs", fan=2), docs_of(spark, texts)
    assert index.runs() == [] and index.counts().count() == 0
    for batch in range(5):
        index.add(docs.where(F.col("doc_id") % 5 == batch))
    assert index.runs() == [(0, 3), (4, 4)]
    again = lines.LineIndex(spark, f"{tmp_path}/runs", fan=2)
    assert sorted(map(tuple, lines.without_common_lines(docs, again, 5).collect())) == without_lines(texts, 5)


def ranked(texts, items, top):
    terms = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t or ""))) for t in texts]
    sizes = [sum(t.values()) for t in terms]
    documents, often = sum(s > 0 for s in sizes), Counter(w for t in terms for w in t)
    rows = []
    for item_id, text in items:
        query = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        scores = []
        for i, (t, n) in enumerate(zip(terms, sizes)):
            m = 75 + 25 * n * documents // sum(sizes)
            scores.append((-sum(floor(1000 * log((2 * documents + 2) / (2 * often[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 12 * m)) for w in query), i))
        rows += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1) if s < 0]
    return sorted(rows)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    chance = random.Random(6)
    word = lambda: chance.choice("AbcdéÀ") + str(int(chance.paretovariate(0.6)) % 300)
    texts = [" ".join(word() for _ in range(chance.randrange(60))) for _ in range(300)]
    texts += texts[:40] + [None, "", "?!", "b1-" * 5000, "c2" * 4000 + " b1 b3"]
    items = [(i, " ".join(word() for _ in range(chance.randrange(1, 30)))) for i in range(30)] + [(50, None), (51, "..."), (52, "zzz"), (53, "b1 b1 B1")]
    given = spark.createDataFrame(items + items[:2], "item_id long, text string").withColumn("score", F.lit("x"))
    assert sorted(map(tuple, search.rank_documents(docs_of(spark, texts), given, 7).collect())) == ranked(texts, items, 7)
    # The same with several blocks of queries, and with texts read in stretches.
    for name, value in {"BLOCK_ITEMS": 20, "SLICE": 512, "LOOKUPS": 2000, "STEP": 3}.items():
        monkeypatch.setattr(search, name, value)
    assert sorted(map(tuple, search.rank_documents(docs_of(spark, texts), given, 7).collect())) == ranked(texts, items, 7)


def hardest(vectors, every):
    rows = []
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in vectors}
    labels = {i: label for i, _, label in vectors}
    for anchor in [i for i in whole if i % every == 0]:
        score = {i: int(v @ whole[anchor]) for i, v in whole.items()}
        order = sorted((i for i in whole if i != anchor), key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[anchor]][:5]:
            hard = [i for i in order if labels[i] != labels[anchor] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            rows += [(anchor, p, rank, i, score[p], score[i]) for rank, i in enumerate(hard[:5], 1)]
    return sorted(rows)


@pytest.mark.parametrize("tile, block", [(1024, 8192), (7, 5)])
def test_hard_negatives_equal_comparing_all_rows(spark, monkeypatch, tile, block):
    monkeypatch.setattr(negatives, "TILE", tile)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block)
    chance = np.random.default_rng(3)
    centres = chance.standard_normal((6, 20))
    vectors = [(i + 2**60, (centres[i % 6] * (i % 5 > 0) + chance.standard_normal(20) * 0.5).round(1).tolist(), i % 4) for i in range(300)]
    vectors += [(2**60 + 300 + i, vectors[i][1], i % 3) for i in range(40)] + [(2**60 + 600, [0.0] * 20, 1), (2**60 + 620, [-5.0] * 20, 9)]
    odd = [(1, None, 1), (2, [0.1] * 19 + [None], 1), (3, [0.1] * 19 + [float("nan")], 1), (4, [float("inf")] * 20, 1), (20, [0.1] * 20, None), (5, [1.0], 1), (None, [0.1] * 20, 1), (7, [], 1)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("x")).repartition(3)
    vectors = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in vectors]
    found = negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == hardest(vectors, 20)


def test_empty_tables(spark):
    docs, items = docs_of(spark, ["a"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    none = docs.where("false")
    assert lines.remove_common_lines(none).count() == 0
    assert search.rank_documents(none, items).count() == search.rank_documents(docs, items.where("false")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.mine_hard_negatives(vectors, F.lit(True)).count() == 0
