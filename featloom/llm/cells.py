"""Compare rows that share a key, with no limit on how many share it.

Rows of a large group are dealt to tiles, and every pair of tiles meets in one
cell. So each two rows of a group meet exactly once, and no task holds more than
two tiles of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_to_cells(rows: DataFrame, key: str, member: str, tile_rows: int) -> DataFrame:
    """``rows`` with columns ``low``, ``high`` and ``tile``; rows that are alone with their key go.

    Two rows with the same ``key`` are compared in cell ``(low, high)``: all
    rows with each other where ``low = high``, else rows of different tiles only.
    """
    # The key is computed anew, so that Spark shuffles the sizes too and can split a large group in the join.
    sizes = (rows.groupBy(key).count().where("count > 1")
             .select(F.col(key).bitwiseOR(F.lit(0)).alias("_key"), F.ceil(F.col("count") / tile_rows).alias("_tiles")))
    tile = F.pmod(F.xxhash64(member, key), "_tiles").cast("int")
    return (rows.join(sizes, rows[key] == sizes["_key"]).withColumn("tile", tile)
            .withColumn("_other", F.explode(F.expr("sequence(0, cast(_tiles AS int) - 1)")))
            .withColumns({"low": F.least("tile", "_other"), "high": F.greatest("tile", "_other")})
            .drop("_key", "_tiles", "_other"))


def compare_cells(cells: DataFrame, key: str, compare: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                  schema: str) -> DataFrame:
    """Call ``compare`` with all rows of each cell and gather what it returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pa.concat_batches([rest, batch])
            marks = [rows.column(name).to_numpy() for name in (key, "low", "high")]
            changes = np.flatnonzero(np.logical_or.reduce([m[1:] != m[:-1] for m in marks])) + 1
            bounds = np.concatenate([[0], changes])
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                if end - start > 1 and (out := compare(rows.slice(start, end - start))) is not None:
                    yield out
            rest = rows.slice(bounds[-1])
        if rest is not None and len(rest) > 1 and (out := compare(rest)) is not None:
            yield out

    order = (key, "low", "high")
    return cells.repartition(*order).sortWithinPartitions(*order).mapInArrow(run, schema)


class Joined:
    """Sets of numbers from 0 on that are joined link by link; each set is named by its smallest number."""

    def __init__(self, size: int) -> None:
        self.names = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            a, b = self.names[left], self.names[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            self.names[np.maximum(a, b)] = np.minimum(a, b)
            while (self.names[self.names] != self.names).any():
                self.names = self.names[self.names]
