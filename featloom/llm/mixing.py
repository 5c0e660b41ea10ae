"""Mix sources to target weights without repeating any of them too often.

Targets come from capped water-filling: every source gets its weighted share, no
source more than ``most_epochs`` times its size, and what is left over goes to
the others by weight until no target is too large. Documents then repeat as
often as their source's target asks: a whole number of times, and once more for
the seeded part of the source that makes up the fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featloom.llm.storage import kept

BUCKET_BITS = 16
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Weights for sources in code point order, null last, starting over after the last weight."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")


def water_filling(sources: DataFrame, weight: Column, share: float, most_epochs: float, least_epochs: float = 0.0) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``; one row per source is all that this looks at.

    A source is full where its cap is small for its weight. With sources in that
    order, the full ones come first, and the level of the rest follows from running sums.
    Sources without words or weight are full from the start, with nothing. Every source
    has ``least_epochs`` times its size beforehand; only what the mix has beyond that is dealt out.
    """
    everything = Window.partitionBy()
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = F.try_divide(F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
                         F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("weight", weight)
            .withColumn("cap", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(most_epochs - least_epochs))).otherwise(0.0))
            .withColumns({"fills_at": F.when(F.col("cap") > 0, F.col("cap") / F.col("weight")).otherwise(0.0),
                          "total": F.sum("source_size").over(everything) * F.lit(float(max(share - least_epochs, 0)))})
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("fills_at") >= F.col("level"), F.col("level"))).over(everything))
            .withColumn("target", F.when(F.col("fills_at") < F.col("level"), F.col("cap"))
                        .otherwise(F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))))
            .select("source", "source_size", (F.col("target") + F.col("source_size") * F.lit(float(least_epochs))).alias("target")))


def _bucket(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - BUCKET_BITS)


def plan_mix(sized: DataFrame, weight: Column, share: float, most_epochs: float, least_epochs: float = 0.0) -> DataFrame:
    """How often each source of ``sized (source, bucket, size)`` repeats: one row per source.

    All documents repeat ``whole`` times, and once more up to ``last_bucket``,
    which ends as near to the target as a bucket can.
    """
    # At most 2 ** BUCKET_BITS rows per source, however many documents it has.
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = water_filling(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weight, share, most_epochs, least_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(epochs)).withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))
    order = Window.partitionBy("source").orderBy("bucket")
    middle = F.sum("bucket_size").over(order) - F.col("bucket_size") / 2
    parts = targets.select(F.col("source").alias("_source"), "part")
    ends = (buckets.withColumn("middle", middle)
            .join(parts, F.col("source").eqNullSafe(F.col("_source")))
            .where("part > 0 AND middle <= part").groupBy("_source").agg(F.max("bucket").alias("last_bucket")))
    return (targets.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(F.col("source").alias("_source"), "source_size", "target", "whole", F.coalesce("last_bucket", F.lit(-1)).alias("last_bucket")))


def _mixed(docs: DataFrame, weight: Column, share: float, most_epochs: float, seed: int, doc_id: str, text: str,
           source: str, least_epochs: float = 0.0) -> DataFrame:
    """``doc``, a struct of all columns of ``docs``, with its size, its source's figures and ``repeats``."""
    sized = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                        _bucket(F.col(doc_id), seed).alias("bucket"))
    plan = kept(plan_mix(sized.select("source", "size", "bucket"), weight, share, most_epochs, least_epochs))
    if plan.count() <= BROADCAST_SOURCES:  # else Spark shuffles the documents and splits large sources
        plan = F.broadcast(plan)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "repeats", F.col("whole") + (F.col("bucket") <= F.col("last_bucket")).cast("long"))


def mix_sources(docs: DataFrame, weight: Column, share: float, most_epochs: float = 2.0, seed: int = 5,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``(doc_id, size, source_size, target, repeats, taken)`` for every row of ``docs``, counted in words.

    The mix has ``share`` times all words of ``docs``. ``weight`` is a column
    over ``source`` and ``source_size``. A null source is a source of its own.
    The fraction of a source is filled with documents in the order of a seeded
    hash of their ids, so that reruns agree; rows with equal ids go together.
    """
    mixed = _mixed(docs.select(doc_id, text, source), weight, share, most_epochs, seed, doc_id, text, source)
    return mixed.select(F.col("doc")[doc_id].alias("doc_id"), "size", "source_size", "target", "repeats",
                        (F.col("size") * F.col("repeats")).alias("taken"))


def repeat_documents(docs: DataFrame, weight: Column, share: float, most_epochs: float = 2.0, seed: int = 5,
                     doc_id: str = "doc_id", text: str = "text", source: str = "source",
                     least_epochs: float = 0.0) -> DataFrame:
    """The mix itself: each row of ``docs``, with all its columns, as often as ``mix_sources`` says.

    With ``least_epochs``, every source with words comes that many times before weights count.
    """
    mixed = _mixed(docs, weight, share, most_epochs, seed, doc_id, text, source, least_epochs).where("repeats > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))).select("doc.*")
