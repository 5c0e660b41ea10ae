"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featloom.llm.storage import kept


def _lowest(links: DataFrame) -> DataFrame:
    """Every link ``(u, v)`` with ``low``, the smallest neighbour of ``u``."""
    # The node is computed anew, so that Spark shuffles both sides and can split a node with very many links.
    lowest = links.groupBy("u").agg(F.min("v").alias("low")).select(F.col("u").bitwiseOR(F.lit(0)).alias("_u"), "low")
    return links.join(lowest, links["u"] == lowest["_u"]).select("u", "v", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: each node first points its
    larger neighbours, then itself and its smaller ones, to the smallest. The
    graph turns into stars in a number of rounds that grows with its logarithm.
    """
    links = kept(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20, 0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        before = state
        both = links.union(links.select("v", "u"))
        larger = (_lowest(both).where("v > u")
                  .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        lowest = _lowest(larger)
        links = kept(lowest.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                     .union(lowest.select("u", F.col("low").alias("v"))).distinct())
