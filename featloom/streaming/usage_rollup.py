"""Incremental per-owner daily usage totals over arriving usage shards.

A Structured Streaming aggregation keeps the running total of every
(owner, date) in the state store, checkpointed with the source offsets, so a
restart resumes exactly where the last committed micro-batch ended. There is
deliberately no watermark: a row that arrives late, in any later shard,
still updates its own date's total.

Each micro-batch writes the keys it changed, with their new totals, to a
fresh attempt folder under its batch id. A batch replayed after a failure
writes the same rows again under a new attempt; readers keep one attempt
per batch, and a key's current total is its row from the latest batch, so
compacting the log is one aggregation and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.sources.tables import USER_APP_USAGE_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _write_batch(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.parquet(f"{table_dir}/updates/batch={batch_id:012d}/attempt=a{attempt}"))
    return write


def run_usage_rollup(spark: SparkSession, source_path: str, table_dir: str, checkpoint: str,
                     files_per_batch: int = 1, timeout_seconds: float | None = None) -> None:
    """Process every usage file now present under ``source_path``, then stop.

    Files are taken oldest first, ``files_per_batch`` per micro-batch. State
    lives in RocksDB when the session does not name another provider, so it
    can outgrow memory.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    rows = (spark.readStream.schema(USER_APP_USAGE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_path))
    totals = rows.groupBy("uid", "date").agg(
        F.sum("duration").alias("duration_sum"), F.count(F.lit(1)).alias("n_rows"))
    query = (totals.writeStream.outputMode("update")
             .foreachBatch(_write_batch(table_dir))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def read_usage_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current totals: one row per (uid, date), its latest update."""
    updates = spark.read.parquet(f"{table_dir}/updates")
    # One attempt per batch: a bounded table of one row per micro-batch.
    chosen = updates.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    updates = updates.join(F.broadcast(chosen), ["batch_id", "attempt"])
    latest = updates.groupBy("uid", "date").agg(
        F.max_by(F.struct("duration_sum", "n_rows"), "batch_id").alias("_t"))
    return latest.select("uid", "date",
                         F.coalesce(F.col("_t.duration_sum"), F.lit(0.0)).alias("duration_sum"),
                         F.col("_t.n_rows").alias("n_rows"))
