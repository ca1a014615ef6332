"""The stages of corpus preparation, one by one and together.  All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, score string, lang_pred string"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", "p") for i, text, lang in rows], SCHEMA)


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


@pytest.fixture(scope="module")
def sentences():
    chance = random.Random(1)
    words = {"en": "the of and to in that which with from have".split(), "de": "der die und nicht eine durch \u00fcber sich auch wird".split()}
    return lambda lang, n: " ".join(chance.choice(words[lang]) for _ in range(n))


def test_language_stage(spark, sentences):
    rows = [(i, sentences(lang, 40), lang) for i, lang in enumerate(["en", "de"] * 40)]
    odd = [(100, None, None), (101, "123 ?!", "en"), (102, "", None), (103, sentences("de", 5), None), (104, "qx", None)]
    docs = docs_of(spark, rows + odd)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and kept.where("doc_id = 103").first()[3:] == ("s", "p")
    assert set(range(80)) | {103} <= set(ids(kept)) <= set(range(80)) | {103, 104}


def test_language_stage_without_labels_keeps_everything(spark, sentences):
    docs = docs_of(spark, [(1, sentences("en", 9), None), (2, None, None)])
    assert ids(corpus_pipeline.known_language(spark, docs, "")) == [1, 2]


def test_exact_copies_stage(spark):
    docs = docs_of(spark, [(1, "Some text", None), (2, "some text", None), (3, "other", None), (3, "other", None), (4, None, None), (5, "", None), (6, "last", None)])
    assert ids(corpus_pipeline.without_copies(spark, docs, "")) == [2, 3, 5, 6]


def test_all_stages(spark, sentences, tmp_path):
    chance = random.Random(2)
    text = lambda: " ".join(f"{sentences('en', 1)}{chance.randrange(10**6)}" for _ in range(60))
    first, item = text(), text()
    rows = [(i, text() + " " + sentences("en", 30), "en") for i in range(30)]
    rows += [(40, first, "en"), (41, first.upper(), "en"), (42, first + " more", "en"), (43, text() + " " + item + " " + text(), "en"), (44, "...", "en")]
    docs_of(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    found = out.where(F.size("token_ids") > 0)
    assert ids(found) == [*range(30), 41] and out.count() == 31


def test_stages_without_documents(spark, tmp_path):
    docs_of(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
