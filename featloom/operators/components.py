"""Connected components of a graph of any size, and of entities that share values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featloom.operators.reshape import join_per_value
from featloom.session import checkpoint_dir


def linked_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is named by its smallest node.

    Each round, every node's neighbours take the smallest node among them as their new neighbour: first the
    larger ones, then the smaller ones. Chains shorten by half or more, so the number of rounds grows with
    the logarithm of the longest. No node gathers its neighbours in one place.
    """
    checkpoint_dir(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct().checkpoint()

    def with_lowest(of: DataFrame) -> DataFrame:
        lowest = of.groupBy("node").agg(F.min("near").alias("lowest"))
        # The key is made anew, so that both sides are shuffled and a node with very many neighbours can be split.
        return of.join(lowest.withColumn("node", F.col("node") + F.lit(0)), "node")

    state = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38, 0)"))).first()
        if now == state:
            named = pairs.select("near", "near").distinct().toDF("node", "component")
            return pairs.toDF("node", "component").unionByName(named)
        state = now
        larger = (with_lowest(pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))).where("near > node")
                  .select(F.col("near").alias("node"), F.least("node", "lowest").alias("near")).distinct())
        smaller = with_lowest(larger)
        pairs = (smaller.where("near <> lowest").select(F.col("near").alias("node"), F.col("lowest").alias("near"))
                 .unionByName(smaller.select("node", F.col("lowest").alias("near"))).distinct().checkpoint())


def sharing_components(uses: DataFrame, entity: str, value: str) -> tuple[DataFrame, DataFrame]:
    """Components of entities that share values, directly or through others, from distinct ``(entity, value)`` rows.

    Returns ``(entity, component)`` of entities that share a value with another, and ``(component, n_values)``. Each
    entity is linked with the smallest one that uses the same value, never with all of them.
    """
    first = uses.groupBy(value).agg(F.min(entity).alias("first"))
    found = linked_components(join_per_value(uses, first, [value], value).select(F.col(entity).alias("a"), F.col("first").alias("b")))
    counts = (first.join(found.withColumnRenamed("node", "first"), "first").groupBy("component").agg(F.count("*").alias("n_values")))
    return found.withColumnRenamed("node", entity), counts
