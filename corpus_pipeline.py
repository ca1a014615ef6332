"""Preparing a document corpus for training, stage by stage.

Each stage takes (spark, docs, folder) and works on everything that the stage before it
kept.  All stages but the last return the columns of ``docs``; the last adds token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.context import job_dir
from reelrank.functions.joins import broadcast_if_small
from reelrank.llm import bpe, contamination, exact, language, near
from reelrank.sources.layers import materialize
from reelrank.sources.tables import read_table

# A text scores the probability of its language against the others; below this it is a mixture, or in none of them.
LEAST_SCORE = 0.6


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents that are not in a list of ids.  The list is written first, so that a short one goes to the texts instead of these to it."""
    ids = materialize(dropped.select("doc_id").distinct(), job_dir(docs.sparkSession, "dropped"), "ids")
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is not clearly in one of the languages that documents are labelled with.

    Texts without any letter are in none.  If no document has a label, there is nothing to tell languages by, and all stay.
    """
    trees = language.train(docs.where(~language.held_out()))
    if not trees.languages:
        return docs
    # Columns of the documents that are named like the prediction step aside for it.
    own = {c: f"given_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    judged = language.predict(docs.withColumnsRenamed(own), trees)
    clear = judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).drop("lang_pred", "score")
    return clear.withColumnsRenamed({new: old for old, new in own.items()}).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts, also where one document is given several times."""
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = materialize(ids.select("doc_id"), job_dir(spark, "repeated"), "ids")
    kept = _without(docs, exact.deduplicate(docs).where("not kept"))
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(again)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of texts linked by a similarity of 0.8 or more."""
    return _without(docs, near.near_duplicates(docs, percent=80).where("not kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, contamination.find_contamination(docs, read_table(spark, folder, "benchmark")))


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text, and the text that they decode to."""
    return bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("tokens", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage's result is written before the next one starts."""
    docs, out = read_table(spark, folder, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
