"""Near-duplicate texts by SimHash fingerprints.

Fingerprints are compared exactly: numpy XORs one tile of them with another and
counts the bits. Tiles are sorted by their number of set bits, and two tiles
whose numbers differ by more than the radius are skipped. Two fingerprints
within ``radius`` bits share at least two of ``radius + 2`` segments, so only
those that share two segments need to meet, and no link is lost.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.llm.cells import Joined, compare_cells, deal_to_cells
from featloom.llm.components import connected_components
from featloom.llm.storage import kept

TILE = 256


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Majority vote of the bits of every shingle's XXH64; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a whole text as a long; A-Z count as a-z."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def _segment_pairs(radius: int) -> list[int]:
    """Masks, as signed longs, of every two of ``radius + 2`` segments of 64 bits."""
    edges = np.linspace(0, 64, radius + 3).astype(int)
    segments = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    masks = [a | b for a, b in combinations(segments, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first of those it is linked to, directly or through others, as positions."""
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    sorted_prints = prints[order]
    ones = np.bitwise_count(sorted_prints).astype(int)
    joined = Joined(len(prints))
    for at in range(0, len(prints), TILE):
        tile = slice(at, at + TILE)
        for to in range(at, len(prints), TILE):
            if ones[to] - ones[tile][-1] > radius:
                break
            other = slice(to, to + TILE)
            near = np.bitwise_count(sorted_prints[tile, None] ^ sorted_prints[None, other]) <= radius
            left, right = np.nonzero(near)
            joined.link(order[left + at], order[right + to])
    return joined.names


def simhash_components(docs: DataFrame, shingle_words: int = 3, radius: int = 2, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``, the fingerprint as a long.

    Documents are linked where their fingerprints differ in at most ``radius``
    bits; a component is named by its smallest ``doc_id``. Null and empty texts
    have fingerprint 0. A row without an id links to nothing and has a null
    component, unless its fingerprint is that of a row with an id.
    """
    prints = kept(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fingerprint")))
    classes = kept(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")))
            for i, mask in enumerate(_segment_pairs(radius))]
    cells = deal_to_cells(classes.withColumn("key", F.explode(F.array(*keys))), "key", "fingerprint", 1 << 14)

    def compare(cell: pa.RecordBatch) -> pa.RecordBatch | None:
        ids = cell.column("first_id").to_numpy()
        first = close_fingerprints(cell.column("fingerprint").to_numpy().view(np.uint64), radius)
        linked = np.flatnonzero(first != np.arange(len(first)))
        if len(linked):
            return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[first[linked]])], ["a", "b"])
        return None

    components = connected_components(compare_cells(cells, "key", compare, "a long, b long"))
    named = classes.join(components, classes["first_id"] == components["node"], "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(named, prints["fingerprint"] == named["_print"], "left").drop("_print")


def one_of_each_component(docs: DataFrame, shingle_words: int = 3, radius: int = 2, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """The row with the smallest ``doc_id`` of each component, with all its columns; of rows with this id, any one.

    Rows without an id have no place in a component and stay.
    """
    found = simhash_components(docs, shingle_words, radius, doc_id, text)
    chosen = found.where("doc_id = component_id").select(F.col("doc_id").alias("_chosen")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("_id"))
    first = rows.join(chosen, F.col("_id") == F.col("_chosen"), "left_semi").dropDuplicates(["_id"])
    return first.unionByName(rows.where("_id IS NULL")).select("doc.*")
