"""Extracting the main text of web pages.

Gradient-boosted trees judge each block of a page by its text density, links,
attributes, depth and siblings.  What the page's own markup names is evidence besides, where it
names anything.  A dynamic programme over the page's tree then picks
blocks so that choices agree: going down from the root, a path may enter the content
once and leave it once, and each change must be worth its cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import dom

CHANGE_COST = 0.5
# Log-odds of a block that the markup names; sure trees outweigh it.
MARKUP_ODDS = 3.0
CHUNK = 200
DEPTHS = 8
DEPTH = dom.FEATURES.index("depth")
# Features from here on are words in a block's own tag and attributes.
NAMES = dom.FEATURES.index("content words")


@dataclass
class BoostedTrees:
    """Regression trees as arrays: feature, threshold, left and right child (a leaf is its own child), value."""

    trees: list[tuple[np.ndarray, ...]]
    weights: list[float]
    depth: int

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Twice the weighted sum of all trees: the log-odds that a row is content."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for (feature, threshold, left, right, value), weight in zip(self.trees, self.weights):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = np.where(rows[each, feature[node]] <= threshold[node], left[node], right[node])
            total += weight * value[node]
        return 2 * total


def _arrays(root) -> tuple[np.ndarray, ...]:
    """Copy one fitted tree out of the Spark model."""
    rows: list[list[float]] = []

    def visit(node) -> int:
        at = len(rows)
        rows.append([0, 0.0, at, at, node.prediction()])
        if node.subtreeDepth():
            rows[at][:2] = [node.split().featureIndex(), node.split().threshold()]
            rows[at][2] = visit(node.leftChild())
            rows[at][3] = visit(node.rightChild())
        return at

    visit(root)
    columns = list(zip(*rows))
    return tuple(np.array(c, dtype=t) for c, t in zip(columns, (np.int64, float, np.int64, np.int64, float)))


def train(pages: DataFrame, sample_pages: int = 400, trees: int = 10, depth: int = 4) -> BoostedTrees | None:
    """Fit the trees on about ``sample_pages`` pages, chosen by a hash, whose own markup says what is content.

    Blocks in article or main elements, or with such attributes, are examples of content; menus, footers,
    adverts and the like are examples of the rest.  Each block is shown a second time without its names, and pages at
    varying depths, so that the trees also judge pages whose markup names nothing.  Returns None if the sample does not hold both.
    """
    spark = pages.sparkSession
    total = pages.count()
    share = min(1.0, sample_pages / max(1, total))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page in batch["html"]:
                blocks, deeper = dom.parse(page), len(page) % DEPTHS
                for row, mark, block in zip(dom.features(blocks), dom.is_content(blocks), blocks):
                    if block.own and mark:
                        row[DEPTH] += deeper
                        rows += [(float(mark > 0), row), (float(mark > 0), row[:NAMES] + [0.0] * (len(row) - NAMES))]
            yield pd.DataFrame(rows, columns=["label", "row"])

    chosen = pages.where(F.col("html").isNotNull() & (F.pmod(F.xxhash64("html"), F.lit(1_000_003)) < 1_000_003 * share)).select("html")
    found = chosen.mapInPandas(examples, "label double, row array<double>").toPandas()
    if found["label"].nunique() < 2:
        return None
    data = spark.createDataFrame([(label, DenseVector(row)) for label, row in zip(found["label"], found["row"])], ["label", "features"])
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, cacheNodeIds=False).fit(data.coalesce(1).cache())
    return BoostedTrees([_arrays(t._java_obj.rootNode()) for t in model.trees], list(model.treeWeights), depth)


def decode(blocks: list[dom.Block], odds: list[float]) -> list[bool]:
    """Choose the blocks whose text is content, with at most one entry into the content and one exit on each path."""
    inside, outside = [0.0] * len(blocks), [0.0] * len(blocks)
    for i in range(len(blocks) - 1, -1, -1):
        if blocks[i].own:
            inside[i] += odds[i]
        parent = blocks[i].parent
        if parent >= 0:
            inside[parent] += max(inside[i], -CHANGE_COST)
            outside[parent] += max(outside[i], inside[i] - CHANGE_COST)
    state = [0] * len(blocks)
    for i, block in enumerate(blocks):
        before = state[block.parent] if block.parent >= 0 else 0
        if before == 0:
            state[i] = int(inside[i] - CHANGE_COST > outside[i])
        elif before == 1:
            state[i] = 1 if inside[i] >= -CHANGE_COST else 2
        else:
            state[i] = 2
    return [s == 1 for s in state]


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars; one row per input row.

    Lines of the text are the blocks of the page, with character references decoded and white space
    reduced to single spaces.  A null page, or one without main text, gives an empty text.  Without
    pages to learn from, the page's own markup decides alone.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train(pages))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.iloc[at : at + CHUNK]
                trees = [dom.parse(page or "") for page in part["html"]]
                margins = MARKUP_ODDS * np.array([mark for blocks in trees for mark in dom.is_content(blocks)], dtype=float)
                if model is not None:
                    margins += model.margin(np.array([row for blocks in trees for row in dom.features(blocks)]))
                odds = [m.tolist() for m in np.split(margins, np.cumsum([len(blocks) for blocks in trees])[:-1])]
                texts = [dom.block_texts(blocks, decode(blocks, o)) for blocks, o in zip(trees, odds)]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").mapInPandas(
        run, "page_id bigint, url string, text string, n_chars bigint")
