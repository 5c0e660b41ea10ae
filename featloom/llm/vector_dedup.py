"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

A table of the index projects the normalised vectors on random directions, cuts
every direction into steps of equal width and puts vectors with the same steps
into one bucket. Vectors that share a bucket of any table are compared by exact
cosine. Steps are drawn from a normal distribution, which is 2-stable: how likely
two vectors share a step depends on their distance alone. So the number of tables
follows from the share of links that have to be found.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.llm.cells import Joined, compare_cells, deal_to_cells
from featloom.llm.components import connected_components
from featloom.llm.storage import kept
from featloom.llm.vectors import matrix, rows_by_length, usable

TILE_ROWS = 4096
BLOCK = 512


def same_step(distance: float, width: float) -> float:
    """Chance that two points at ``distance`` fall into one step of ``width`` on a random direction."""
    r = width / distance
    return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))


@dataclass(frozen=True)
class StepHashing:
    """``tables`` hash tables, each over ``directions`` random directions."""

    tables: int
    directions: int
    width: float = 3.0
    seed: int = 11

    @classmethod
    def planned(cls, vectors: int, cosine: float, recall: float, bucket_rows: int = 256, width: float = 3.0) -> StepHashing:
        """Enough directions that unrelated vectors fill buckets of about ``bucket_rows``, and
        enough tables that a pair at just ``cosine`` meets with chance ``recall``."""
        directions = max(1, ceil(log(max(vectors / bucket_rows, 1)) / -log(same_step(sqrt(2), width))))
        meets = same_step(sqrt(max(2 - 2 * cosine, 1e-9)), width) ** directions
        return cls(ceil(log(1 - recall) / log(1 - meets)), directions, width)

    def keys(self, units: np.ndarray) -> np.ndarray:
        """One 64-bit bucket key for every vector and table."""
        rng = np.random.default_rng([self.seed, units.shape[1]])
        directions = rng.normal(size=(units.shape[1], self.tables * self.directions))
        offsets = rng.uniform(0, self.width, self.tables * self.directions)
        steps = np.floor((units @ directions + offsets) / self.width).astype(np.int64).view(np.uint64)
        tables = np.arange(self.tables, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(units.shape[1])
        keys = np.tile(tables, (len(units), 1))
        for step in np.moveaxis(steps.reshape(len(units), self.tables, self.directions), 2, 0):
            keys = (keys ^ step) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(31)
        return keys.view(np.int64)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _bucket_keys(vector: Column, hashing: StepHashing) -> Column:
    @F.arrow_udf("array<long>")
    def keys(vectors: pa.Array) -> pa.Array:
        out = np.zeros((len(vectors), hashing.tables), np.int64)
        for rows in rows_by_length(vectors).values():
            out[rows] = hashing.keys(unit_rows(matrix(vectors.take(pa.array(rows)))))
        return pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * hashing.tables, out.ravel())

    return keys(vector)


def _compare(cell: pa.RecordBatch, cosine: float) -> pa.RecordBatch | None:
    """Every vector's new links in a cell, and one vector that it is joined with.

    Two vectors may share buckets of several tables; only the first counts.
    """
    ids, copies, tiles = (cell.column(name).to_numpy() for name in ("first_id", "copies", "tile"))
    units, keys, table = unit_rows(matrix(cell.column("embedding"))), matrix(cell.column("keys")), cell.column("table")[0].as_py()
    within = cell.column("low")[0].as_py() == cell.column("high")[0].as_py()
    links, joined = np.zeros(len(ids), np.int64), Joined(len(ids))
    for at in range(0, len(ids), BLOCK):
        left, right = np.nonzero(units[at:at + BLOCK] @ units[at:].T >= cosine)
        left, right = left + at, right + at
        new = (left < right) & (within | (tiles[left] != tiles[right]))
        left, right = left[new], right[new]
        for earlier in range(table):
            new = keys[left, earlier] != keys[right, earlier]
            left, right = left[new], right[new]
        links += np.bincount(left, copies[right], len(ids)).astype(np.int64)
        links += np.bincount(right, copies[left], len(ids)).astype(np.int64)
        joined.link(left, right)
    found = np.flatnonzero(links)
    if not len(found):
        return None
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[found]), pa.array(links[found]), pa.array(ids[joined.names[found]])], ["a", "links", "b"])


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.93, vec_id: str = "vec_id",
                           embedding: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``n_links`` counts the other rows found with a cosine of at least
    ``cosine``, ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks the row that has it. Equal vectors are compared as one and
    always linked. Vectors that are null, empty, zero or not finite throughout,
    and rows without an id, link with nothing. Vectors of different length don't
    link either.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    takes_part = F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    classes = kept(rows.where(takes_part).groupBy("embedding")
                   .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    hashing = StepHashing.planned(classes.count(), cosine, recall)
    hashed = kept(classes.withColumn("keys", _bucket_keys(F.col("embedding"), hashing)))
    cells = deal_to_cells(hashed.select("first_id", F.posexplode("keys").alias("table", "key")), "key", "first_id", TILE_ROWS)
    found = kept(compare_cells(cells.join(hashed, "first_id"), "key", lambda cell: _compare(cell, cosine),
                               "a long, links long, b long"))
    components = connected_components(found.select("a", "b"))
    named = (classes.join(found.groupBy("a").agg(F.sum("links").alias("links")), F.col("first_id") == F.col("a"), "left")
             .join(components, F.col("first_id") == F.col("node"), "left")
             .select(F.col("embedding").alias("_vector"), "copies", F.coalesce("links", F.lit(0)).alias("links"),
                     F.coalesce("component", "first_id").alias("component")))
    joined = rows.join(named, takes_part & (rows["embedding"] == named["_vector"]), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
