"""Language identification by prediction by partial matching (PPM).

For each language a context tree of variable order holds how often each byte
followed each context of up to three bytes.  A byte that a context has not seen
costs an escape and is then predicted by the next shorter context.  The
statistics are frozen after training, so the number of bits that a language needs
for a text is exact and the same on every executor.  The language with the
shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.llm.arrays import LOWER, byte_column, slices

DEPTH = 3
UNKNOWN = "und"
SLICE = 1 << 18
HELD_OUT_REMAINDER = 2


def held_out() -> F.Column:
    """Documents kept out of training, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT_REMAINDER


@dataclass
class ContextTrees:
    """Context trees of all languages as tables.

    ``symbols`` numbers the bytes seen in training; all others share one number.  For runs of k bytes,
    ``steps[k]`` turns (number of the first k-1 bytes, last symbol) into the number of the run, ``bits[k]``
    holds the code length of its last byte and ``escapes[k]`` the cost of leaving the run as a context.
    The last row of each table stands for runs that no language has seen.
    """

    languages: list[str]
    prior: np.ndarray
    symbols: np.ndarray
    steps: list[np.ndarray]
    bits: list[np.ndarray]
    escapes: list[np.ndarray]

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each row of a byte column."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        if not len(data):
            return out
        width = int(self.symbols.max()) + 1
        symbol = self.symbols[LOWER[data]]
        runs, contexts = [symbol], []
        for k in range(1, len(self.steps)):
            context = np.empty_like(runs[-1])
            context[1:] = runs[-1][:-1]
            context[offsets[:-1][offsets[:-1] < len(data)]] = len(self.escapes[k - 1]) - 1
            contexts.append(context)
            runs.append(self.steps[k][context * width + symbol])

        total = np.zeros((len(data) + 1, len(self.languages)))
        np.cumsum(self._bits_of(len(self.steps) - 1, np.arange(len(data)), runs, contexts), axis=0, out=total[1:])
        return total[offsets[1:]] - total[offsets[:-1]]

    def _bits_of(self, k: int, at: np.ndarray, runs: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        """Code lengths of the bytes at the given places, predicted by contexts of k bytes or, after an escape, fewer."""
        run = runs[k][at]
        bits = self.bits[k][run]
        new = np.flatnonzero(run == len(self.bits[k]) - 1) if k else ()
        if len(new):
            where = at[new]
            bits[new] = self.escapes[k - 1][contexts[k - 1][where]] + self._bits_of(k - 1, where, runs, contexts)
        return bits


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of 1 to DEPTH + 1 bytes occurs, by language.  A run is packed into a number, its length above it."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        data, offsets = byte_column(batch.column("text"))
        for lang in sorted(set(langs)):
            rows = [LOWER[data[offsets[i] : offsets[i + 1]]].astype(np.int64) for i in np.flatnonzero(langs == lang)]
            for size in range(1, DEPTH + 2):
                packed = [sum(r[j : len(r) - size + 1 + j] << (8 * (size - 1 - j)) for j in range(size)) for r in rows if len(r) >= size]
                if packed:
                    runs, counts = np.unique(np.concatenate(packed), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(runs), pa.string()),
                                                      "run": runs | (size << 40), "n": counts.astype(np.int64)})


def train(docs: DataFrame, docs_per_language: int = 1000) -> ContextTrees:
    """Fit the trees on about ``docs_per_language`` whole labelled texts of each language, chosen by a hash.

    Rows without language or text do not take part.  The statistics that reach the driver are bounded
    by that sample.  Without any labelled text there are no languages to tell apart.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return ContextTrees([], np.zeros(0), np.zeros(256, np.int64), [], [], [])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * F.element_at(share, F.col("lang")))
    counts = (sample.select("lang", "text").mapInArrow(_count_runs, "lang string, run bigint, n bigint")
              .groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sizes)
    return build_trees(counts, languages, np.array([sizes[x] for x in languages], dtype=float))


def build_trees(counts: pd.DataFrame, languages: list[str], sizes: np.ndarray) -> ContextTrees:
    """Turn run counts by language into tables of code lengths and escape costs."""
    place = {lang: i for i, lang in enumerate(languages)}
    width_of = counts["run"].to_numpy() >> 40
    symbols = np.full(256, -1, dtype=np.int64)
    steps, bits, escapes, before, table = [], [], [], np.zeros(1, np.int64), None
    for size in range(1, DEPTH + 2):
        part = counts[width_of == size]
        packed = part["run"].to_numpy() & ((1 << 40) - 1)
        runs = np.unique(packed)
        seen = np.zeros((len(runs) + 1, len(languages)))
        seen[np.searchsorted(runs, packed), part["lang"].map(place).to_numpy(dtype=np.int64)] = part["n"]
        if size == 1:
            symbols[runs] = np.arange(len(runs))
            symbols[symbols < 0] = len(runs)
            width, parent = len(runs) + 1, np.zeros(len(runs), np.int64)
            table = np.arange(width)
        else:
            parent = np.searchsorted(before, runs >> 8)
            table = np.full((len(before) + 1) * width, len(runs), dtype=np.int64)
            table[parent * width + symbols[runs & 255]] = np.arange(len(runs))
        contexts = 1 if size == 1 else len(before) + 1
        total, kinds = np.zeros((contexts, len(languages))), np.zeros((contexts, len(languages)))
        np.add.at(total, parent, seen[:-1])
        np.add.at(kinds, parent, seen[:-1] > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            leave = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            direct = -np.log2(seen[:-1] / (total + kinds)[parent])
        # A byte that this language has not seen here costs an escape, then its code in the shorter context.
        if size == 1:
            shorter = np.full((len(runs), len(languages)), 8.0)
        else:
            shorter = bits[-1][steps[-1][_suffix(runs, size, before, symbols, width, steps)]] if size > 2 else bits[0][symbols[runs & 255]]
        cost = np.where(seen[:-1] > 0, direct, leave[parent] + shorter)
        last = leave[0] + 8.0 if size == 1 else np.zeros(len(languages))
        if size > 1:
            escapes.append(leave)
        steps.append(table)
        bits.append(np.vstack([cost, last]))
        before = runs
    return ContextTrees(languages, -np.log2(sizes / sizes.sum()), symbols, steps, bits, escapes)


def _suffix(runs: np.ndarray, size: int, before: np.ndarray, symbols: np.ndarray, width: int, steps: list[np.ndarray]) -> np.ndarray:
    """Where ``steps`` of the shorter length lists each run without its first byte."""
    number = symbols[(runs >> (8 * (size - 2))) & 255]
    for k in range(1, size - 2):
        number = steps[k][number * width + symbols[(runs >> (8 * (size - 2 - k))) & 255]]
    return number * width + symbols[runs & 255]


def predict(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability (0 to 1) of that language against the others.

    Only the text decides.  A null text, or one without any letter, gets ``und`` and score 0; so does
    every text if ``trees`` know no language.
    Existing columns of these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if not trees.languages:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array(model.languages, dtype=object)
        for batch in batches:
            data, offsets = byte_column(batch.column("text"))
            bits = np.zeros((batch.num_rows, len(names)))
            for a, b in slices(offsets, SLICE):
                bits[a:b] = model.code_lengths(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            bits += model.prior
            best = bits.argmin(axis=1)
            odds = np.exp2(np.minimum(0, bits.min(axis=1, keepdims=True) - bits)).sum(axis=1)
            letters = np.array(batch.column("_letters").fill_null(False).to_pylist(), dtype=bool)
            pred, score = np.where(letters, names[best], UNKNOWN), np.where(letters, 1 / odds, 0.0)
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "_letters"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(pred, pa.string()), pa.array(score)], names=out_names)

    schema = StructType([*docs.schema, *StructType.fromDDL("lang_pred string, score double")])
    out_names = schema.names
    return docs.withColumn("_letters", F.col("text").rlike(r"\p{L}")).mapInArrow(run, schema)


def identify(docs: DataFrame) -> DataFrame:
    """Predict the language of every text with trees learnt from the labelled documents that are not held out.

    Returns doc_id, held_out, lang_pred and score, one row per input row.
    """
    trees = train(docs.where(~held_out()))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out().alias("held_out"), "text")
    return predict(texts, trees).drop("text")
