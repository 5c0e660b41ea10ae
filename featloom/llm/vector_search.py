"""Exact search for the vectors with the largest inner products.

Every vector is cut into 1, 4 and 16 segments, and for each segment its mean and
deviation are known. Two segments are at least as far apart as their means and
deviations are, so these bound the distance of two vectors from below and with it
their inner product from above. Bounds go from coarse to fine; only what may
still be among the best is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featloom.llm.vectors import matrix, rows_by_length, usable

SEGMENTS = (1, 4, 16)
QUERY_BLOCK = 4096
TILE = 1024


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of every segment, times the root of its length."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    sizes = np.diff(edges)
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / sizes
    squares = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, edges[:-1], axis=1)
    return np.concatenate([means * np.sqrt(sizes), np.sqrt(squares)], axis=1)


def _largest_products(levels: list[np.ndarray], others: list[np.ndarray], least: np.ndarray) -> tuple[np.ndarray, ...]:
    """Positions of the pairs whose inner product may reach the query's ``least``, and their products.

    The distance bound ``|q - x|^2 >= |s(q) - s(x)|^2`` over statistics ``s`` says ``q.x <= s(q).s(x)``,
    as ``|s(x)| = |x|``.
    """
    queries, rows = np.arange(len(levels[0])), np.arange(len(others[0]))
    for own, other in zip(levels[:-1], others[:-1], strict=True):
        bound = own[queries] @ other[rows].T
        open_ = bound * (1 + 1e-9) + 1e-6 * (1 + np.abs(bound)) >= least[queries, None]
        queries, rows = queries[open_.any(axis=1)], rows[open_.any(axis=0)]
        if not len(queries):
            break
    return queries, rows, levels[-1][queries] @ others[-1][rows].T


def _search(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: dict[int, tuple[np.ndarray, list[np.ndarray]]],
            top: int) -> Iterator[pa.RecordBatch]:
    """The best ``top`` rows of one partition for every query, better ones first, then smaller ids."""
    scores = np.full((len(query_ids), top), -np.inf)
    ids = np.full((len(query_ids), top), np.iinfo(np.int64).max)
    for batch in batches:
        vectors = batch.column("vector")
        for length, places in rows_by_length(vectors).items():
            if length not in queries:
                continue
            own, levels = queries[length]
            numbers = matrix(vectors.take(pa.array(places))).astype(np.float64)
            row_ids = batch.column("vec_id").to_numpy()[places]
            order = np.argsort(row_ids, kind="stable")
            for at in range(0, len(order), TILE):
                tile = order[at:at + TILE]
                others = [segment_statistics(numbers[tile], s) for s in SEGMENTS] + [numbers[tile]]
                asked, rows, products = _largest_products(levels, others, scores[own, -1])
                if not len(asked):
                    continue
                asked, rows = own[asked], row_ids[tile][rows]
                products[query_ids[asked, None] == rows] = -np.inf
                best = np.argsort(-products, axis=1, kind="stable")[:, :top]
                both = np.concatenate([scores[asked], np.take_along_axis(products, best, axis=1)], axis=1)
                names = np.concatenate([ids[asked], rows[best]], axis=1)
                first = np.lexsort((names, -both), axis=1)[:, :top]
                scores[asked] = np.take_along_axis(both, first, axis=1)
                ids[asked] = np.take_along_axis(names, first, axis=1)
    asked, _ = found = np.nonzero(scores > -np.inf)
    yield pa.RecordBatch.from_arrays(
        [pa.array(query_ids[asked]), pa.array(ids[found]), pa.array(scores[found].astype(np.int64))],
        ["query_id", "vec_id", "score"])


def top_inner_products(vectors: DataFrame, is_query: Column, top: int = 5, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``top`` rows with the largest inner product of whole numbers.

    Every row but those with the query's own id is searched; ties go to smaller
    ids. Queries are asked in blocks of at most ``QUERY_BLOCK``, the only rows
    that are sent to every executor. Vectors that are null, empty or not finite
    throughout, and rows without an id, take no part; vectors are compared with those of
    their own length. If several rows have a query's id, the smallest vector asks.
    """
    usable_rows = (vectors.where(F.col(vec_id).isNotNull() & usable(F.col(embedding)))
                   .select(F.col(vec_id).cast("long").alias("vec_id"), whole_numbers(F.col(embedding)).alias("vector"),
                           is_query.alias("asks")))
    rows = usable_rows.select("vec_id", "vector")
    queries = usable_rows.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, ceil(queries.count() / (QUERY_BLOCK * 0.8)))
    found = None
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        for at in range(0, max(len(asked), 1), QUERY_BLOCK):
            part = asked.slice(at, QUERY_BLOCK)
            best = rows.mapInArrow(_searcher(part, top), "query_id long, vec_id long, score long")
            found = best if found is None else found.union(best)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def _searcher(asked: pa.Table, top: int):
    query_ids = asked.column("vec_id").to_numpy()
    queries = {}
    if len(asked):
        vectors = asked.column("vector").combine_chunks()
        for length, places in rows_by_length(vectors).items():
            numbers = matrix(vectors.take(pa.array(places))).astype(np.float64)
            queries[length] = places, [segment_statistics(numbers, s) for s in SEGMENTS] + [numbers]
    return lambda batches: _search(batches, query_ids, queries, top)
