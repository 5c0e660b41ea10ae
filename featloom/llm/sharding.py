"""Deal records to weighted shards by rendezvous hashing.

Every shard bids for every record with a number drawn from a hash of the
record's key and the shard; the highest bid wins. So a record moves only when a
new shard outbids all others: growing from n to n + 1 equal shards moves one
record in n + 1, all of them to the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BITS = 12


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins ``key``; each wins in proportion to its weight."""

    def bid(shard: int, weight: float) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((F.lit(-float(weight)) / F.ln(drawn)).alias("bid"), F.lit(shard).alias("shard"))

    bids = [bid(shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    return F.greatest(*bids)["shard"] if len(bids) > 1 else bids[0]["shard"]


def deal_to_shards(docs: DataFrame, weights: Sequence[float], next_weight: float = 1.0, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` for every row of ``docs``.

    ``size`` is the number of UTF-8 bytes and one for the record's end, ``slot``
    the record's place in its shard, without gaps from 0, and ``grown_shard`` where the
    record goes once a shard of ``next_weight`` joins. The id alone decides the
    shard; rows without an id share one. A null text has no bytes.
    """
    text_bytes = F.coalesce(F.col(text), F.lit(""))
    dealt = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(text_bytes) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text_bytes.cast("binary")).alias("text_crc32"), F.xxhash64(doc_id).alias("key"))
    dealt = dealt.withColumns({"shard": rendezvous_shard(F.col("key"), weights),
                               "grown_shard": rendezvous_shard(F.col("key"), [*weights, next_weight])})
    # Slots are numbered within 2 ** SLOT_BITS parts of each shard, so no task sorts a whole shard.
    part = F.shiftrightunsigned(F.xxhash64(F.lit("slot"), "key"), 64 - SLOT_BITS)
    dealt = dealt.withColumn("part", part)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "part").count().select(
        F.col("shard").alias("_shard"), F.col("part").alias("_part"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "doc_id", "text_crc32", "size"))
    return (dealt.withColumn("place", place)
            .join(F.broadcast(starts), (F.col("shard") == F.col("_shard")) & (F.col("part") == F.col("_part")))
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], doc_id: str = "doc_id") -> None:
    """Write whole rows as Parquet, one folder ``_shard=n`` for each shard. Rows without an id go to one shard."""
    docs.withColumn("_shard", rendezvous_shard(F.xxhash64(doc_id), weights)).write.partitionBy("_shard").parquet(path)
