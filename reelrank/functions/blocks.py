"""The best partners of every row, found by comparing all rows of two tables without copying either.

Rows are packed into blocks that are written once.  A task pairs its blocks of the left side with a stretch of the right side, which it reads from
there, so what is shuffled and stored grows with the tables and only the comparing with their product.  For each left row a task passes on no
more than the best ``k`` partners of its stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.context import shared_dir
from reelrank.functions.topk import SCORE_DECIMALS

# Rows of a block, and of the stretch of the right side that one task reads.
BLOCK_ROWS = 2048
STRETCH_ROWS = 1 << 17
# Blocks shrink to this many rows where there would be fewer of them than cores.
LEAST_ROWS = 256
ROW = "_row"


def packed(rows: DataFrame, parts: int, block_rows: int) -> DataFrame:
    """The rows as blocks (one binary column) of at most ``block_rows`` each, written to the shared folder."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, batch.schema) as stream:
                    stream.write_batch(batch.slice(at, block_rows))
                yield pa.RecordBatch.from_arrays([pa.array([out.getvalue().to_pybytes()], pa.binary())], names=["block"])

    shared_dir(rows.sparkSession)
    return rows.repartition(parts).mapInArrow(pack, "block binary").checkpoint()


def best_columns(scores: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best columns of each row, by rounded score descending, then id: their rows and columns.

    Columns that score minus infinity or less than the row's ``floor`` are left out.  Only scores at or above a row's last place are sorted.
    """
    k = min(k, len(ids))
    if floor is None or np.isneginf(floor).any():
        last = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
        floor = last if floor is None else np.maximum(last, floor)
    # Scores that round alike lie less than one unit of the last decimal apart.
    rows, cols = np.nonzero((scores >= (floor - 10.0**-SCORE_DECIMALS)[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[cols], -np.round(scores[rows, cols], SCORE_DECIMALS), rows))
    rows, cols = rows[order], cols[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], cols[place < k]


def _cut(found: list[pd.DataFrame], size: int, k: int, item: str, score: str) -> tuple[pd.DataFrame, np.ndarray]:
    """The ``k`` best of each left row, and the score that a further partner must reach (minus infinity while there are fewer)."""
    every = pd.concat(found, ignore_index=True)
    keys, rows = np.round(every[score].to_numpy(), SCORE_DECIMALS), every[ROW].to_numpy()
    order = np.lexsort((every[item].to_numpy(), -keys, rows))
    place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
    floor, last = np.full(size, -np.inf), order[place == k - 1]
    floor[rows[last]] = keys[last]
    return every.iloc[order[place < k]], floor


def best_partners(
    left: DataFrame, right: DataFrame, compare: Callable, schema: str, k: int, item: str = "movieId", score: str = "score",
    block_rows: int = BLOCK_ROWS, stretch_rows: int = STRETCH_ROWS,
) -> DataFrame:
    """For every row of ``left`` at least its ``k`` best rows of ``right``, by rounded ``score`` descending, then ``item``.

    ``compare(left_block, right_block, floor)`` gets two pandas blocks and the score that each left row's partners must reach.  It
    returns the columns of ``schema`` and ``_row``, the position in the left block.
    """
    n_left, n_right = left.count(), right.count()
    cores = left.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-n_left // block_rows), min(cores, -(-n_left // LEAST_ROWS)))
    blocks = packed(left, parts, block_rows).withColumnRenamed("block", "left")
    # As few stretches as memory allows, since each passes on its own best; more only where there would be fewer tasks than cores.
    stretches = max(1, -(-n_right // stretch_rows), min(-(-2 * cores // parts), -(-n_right // block_rows)))
    others = packed(right, stretches, block_rows).withColumnRenamed("block", "right")

    def read(block: bytes) -> pd.DataFrame:
        return pa.ipc.open_stream(block).read_all().to_pandas()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = rows = held = floor = None
        for batch in batches:
            for mine, other in zip(batch["left"], batch["right"]):
                if mine != now:
                    if held is not None:
                        yield held.drop(columns=ROW)
                    now, rows, held = mine, read(mine), None
                    floor = np.full(len(rows), -np.inf)
                found = compare(rows, read(other), floor)
                if len(found):
                    held, floor = _cut([found] if held is None else [held, found], len(rows), k, item, score)
        if held is not None:
            yield held.drop(columns=ROW)

    # The hint keeps Spark from sending one side to every task as a whole.
    return blocks.hint("shuffle_replicate_nl").crossJoin(others).mapInPandas(run, schema)
