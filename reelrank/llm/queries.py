"""Jobs over a data folder: each applies one text operation to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (bpe, contamination, exact, fm_index, language, lines, main_text, near, negatives, packing,
                          personal_data, search, suffixes)
from reelrank.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which row of its equal texts stays."""
    return exact.deduplicate(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.identify(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ids and decoded text of every document."""
    return bpe.token_digests(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packing.pack(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, addresses, card, phone and account numbers in every document."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without byte strings of 200 that occur more than once."""
    return suffixes.remove_repeats(read_table(spark, folder, "documents"))


def without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 50 words that an earlier document holds."""
    return fm_index.remove_repeats(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near.near_duplicates(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return contamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(read_table(spark, folder, "pages"))


def without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that at least ten documents share."""
    found = lines.remove_common_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, by weighted words."""
    return search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector.  Every seventh row is relabelled first, so that close rows differ in label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").withColumn("label", label)
    return negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
