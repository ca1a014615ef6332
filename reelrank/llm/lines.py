"""Removing lines that many documents share, such as menus, notices and licence headers.

How many documents hold each line is kept in an index of sorted runs.  A new batch of
documents adds one run; when several runs of one level have come together, they are merged
into one run of the next level.  Old text is never read again: a batch is compared with the
runs alone.  Everything is built-in expressions over (line hash, number) rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.context import job_dir, shared_dir
from reelrank.llm.repeats import with_owner

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = "line binary, n bigint, first int, last int"
# A line in more than this share of all (document, line) rows is one of at most 100,000 such lines.
BROADCAST_SHARE = 1e-5


def line_keys(text: Column) -> Column:
    """The key of each line: letters A-Z in lower case, no blanks at its ends."""
    # Lower-casing whole texts is fast where they are ASCII; elsewhere it would change other letters too.
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.transform(F.split(folded, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def _hash(key: Column) -> Column:
    return F.unhex(F.md5(key))


@dataclass
class LineIndex:
    """In how many documents each line occurs, as levels of runs sorted by line hash, stored in one folder.

    A run covers the batches ``first`` to ``last``.  After every ``fan`` runs of equal length these are merged;
    the longer run then stands for them, and readers skip the shorter ones.
    """

    spark: SparkSession
    folder: str
    fan: int = 4

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(RUN).parquet(self.folder)

    def runs(self) -> list[tuple[int, int]]:
        """The batches that each current run covers, in order."""
        try:
            found = {(r["first"], r["last"]) for r in self._stored().select("first", "last").distinct().collect()}
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(r for r in found if not any(o != r and o[0] <= r[0] and r[1] <= o[1] for o in found))

    def _write(self, counts: DataFrame) -> None:
        (counts.repartition("first", "line").sortWithinPartitions("first", "line")
         .write.mode("append").partitionBy("first", "last").parquet(self.folder))

    def add(self, docs: DataFrame, batches: int = 1) -> None:
        """Count the lines of new documents.  A large load can come as several batches, each of which becomes a run."""
        runs = self.runs()
        start = runs[-1][1] + 1 if runs else 0
        text = F.coalesce("text", F.lit(""))
        batch = (F.pmod(F.xxhash64(text), F.lit(batches)) + start).cast("int")
        lines = docs.select(batch.alias("first"), F.explode(F.array_distinct(line_keys(text))).alias("key")).where("key <> ''")
        self._write(lines.groupBy("first", _hash(F.col("key")).alias("line")).agg(F.count(F.lit(1)).alias("n")).withColumn("last", F.col("first")))
        self._compact(start + batches)

    def _compact(self, batches: int) -> None:
        length = self.fan
        while length <= batches:
            runs = self.runs()
            for first in range(0, batches - length + 1, length):
                parts = [r for r in runs if first <= r[0] and r[1] < first + length]
                if len(parts) > 1:
                    self._write(self.counts(parts).withColumn("first", F.lit(first)).withColumn("last", F.lit(first + length - 1)))
            length *= self.fan

    def counts(self, runs: list[tuple[int, int]] | None = None) -> DataFrame:
        """line and n, the number of documents with it, over the given or all current runs."""
        runs = self.runs() if runs is None else runs
        if not runs:
            return self.spark.range(0).select(F.lit(b"").alias("line"), F.col("id").alias("n"))
        current = reduce(Column.__or__, [(F.col("first") == a) & (F.col("last") == b) for a, b in runs])
        return self._stored().where(current).groupBy("line").agg(F.sum("n").alias("n"))


def without_common_lines(docs: DataFrame, index: LineIndex, min_documents: int = 10) -> DataFrame:
    """Documents without the lines that at least ``min_documents`` documents of the index hold.

    Returns one row per input row: doc_id, text (the other lines, joined by line feeds), n_lines (before) and n_dropped.
    Lines are equal but for blanks at their ends and the case of A-Z; blank lines always stay.  A null or empty text is one
    empty line.  Each input row counts as one document, repeated rows too.  A very long text is held by one task, as its
    own list of lines.
    """
    shared_dir(docs.sparkSession)
    texts = with_owner(docs)
    common = index.counts().where(F.col("n") >= min_documents).checkpoint()
    total = index.counts().agg(F.sum("n")).first()[0] or 0
    everywhere = F.col("n") > BROADCAST_SHARE * total
    # Lines found everywhere would each fill a task of the merge join: they are few and go to all tasks instead.
    lines = texts.select("owner", F.posexplode(line_keys(F.col("text"))).alias("place", "key")).where("key <> ''")
    lines = lines.select("owner", "place", _hash(F.col("key")).alias("line"))
    lines = lines.join(F.broadcast(common.where(everywhere).select("line", F.lit(True).alias("known"))), "line", "left")
    spread = F.when(F.col("known"), _hash(F.concat_ws(":", "owner", "place"))).otherwise(F.col("line"))
    rest = common.where(~everywhere).select("line", F.lit(True).alias("found"))
    dropped = (lines.withColumn("line", spread).join(rest.hint("merge"), "line", "left").where("known or found")
               .groupBy("owner").agg(F.collect_set("place").alias("dropped")))
    # The one-element array names the split text, so that it is not split again for every line.
    split = F.array(F.split("text", "\n"))
    kept = F.transform(split, lambda every: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("dropped")), lambda i: F.get(every, i)))[0]
    n_lines = F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit(""))) + 1
    return texts.join(dropped, "owner", "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        n_lines.cast("bigint").alias("n_lines"), F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("bigint").alias("n_dropped"))


def remove_common_lines(docs: DataFrame, min_documents: int = 10, batches: int = 4) -> DataFrame:
    """Index all documents in a new index, then drop the lines that many of them share (see ``without_common_lines``)."""
    spark = docs.sparkSession
    index = LineIndex(spark, job_dir(spark, "lines"))
    index.add(docs, batches)
    return without_common_lines(docs, index, min_documents)
