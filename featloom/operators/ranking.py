"""Global ranks and running totals without a single-task window.

A window with no partition runs in one task. Instead, rows are range
partitioned on the sort key, the assignment is checkpointed so that a retry
sees the same buckets, each bucket is totalled, and the (small, one row per
bucket) exclusive prefix of those totals is broadcast back as an offset for
a window that runs inside each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featloom.session import checkpoint_dir

_PART = "_bucket"


def ranked(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
           running: dict[str, Column] | None = None, within: Sequence[str] = (),
           buckets: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` by ``order`` and running sums of ``running``.

    ``running`` maps an output name to a numeric expression whose cumulative
    sum, up to and including the row, is returned. ``within`` names columns
    whose values restart the rank and the running sums; they must lead
    ``order``, and there may be only a bounded number of such groups
    (classes, attribute names, boosting rounds).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    running = running or {}
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = df
    for name, expr in running.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    staged = staged.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id())
    staged = staged.checkpoint(eager=True)

    totals = staged.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_v_{name}").alias(f"_s_{name}") for name in running],
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{name}").over(before), F.lit(0)).alias(f"_off_{name}")
          for name in running],
    )
    in_bucket = Window.partitionBy(_PART).orderBy(*order)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = staged.join(F.broadcast(offsets), _PART).withColumn(
        rank_col, F.col("_off_n") + F.row_number().over(in_bucket))
    for name in running:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.sum(f"_v_{name}").over(upto))
    if within:
        # Per group: its first global rank and the running totals just before it.
        first = F.struct(F.col(rank_col))
        starts = out.groupBy(*within).agg(
            F.min(rank_col).alias("_start"),
            *[F.min_by(F.col(name) - F.col(f"_v_{name}"), first).alias(f"_base_{name}")
              for name in running])
        out = out.join(F.broadcast(starts), list(within)).withColumn(
            rank_col, F.col(rank_col) - F.col("_start") + 1)
        for name in running:
            out = out.withColumn(name, F.col(name) - F.col(f"_base_{name}"))
        out = out.drop("_start", *[f"_base_{name}" for name in running])
    helper = [_PART, "_off_n", *[f"_off_{r}" for r in running], *[f"_v_{r}" for r in running]]
    return out.drop(*helper)
