"""The usage roll-up stream: restarts neither lose nor double count rows; late rows update."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from featloom.session import work_dir
from featloom.sources.tables import USER_APP_USAGE_SCHEMA
from featloom.streaming.usage_rollup import read_usage_rollup, run_usage_rollup

D1, D2, D3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)
# Shards of usage rows (uid, appid, duration, times, date, shard). Shard 2 holds
# a late row for D1, a repeated row and a row with unknown duration.
SHARDS = [
    [(1, "a1", 10.0, 1, D1, 0), (2, "a2", 5.0, 2, D1, 0)],
    [(1, "a1", 3.0, 1, D2, 1), (1, "a3", None, None, D2, 1)],
    [(1, "a1", 7.0, 1, D1, 2), (2, "a2", 1.0, 1, D3, 2), (2, "a2", 1.0, 1, D3, 2),
     (3, "a9", None, 4, D3, 2)],
]


def _land(spark, landing, index):
    rows = spark.createDataFrame(SHARDS[index], USER_APP_USAGE_SCHEMA)
    rows.coalesce(1).write.parquet(os.path.join(landing, f"s{index:02d}"))


def test_restart_resumes_without_loss_or_double_count(spark):
    base = work_dir(spark, f"test-stream/run-{uuid.uuid4().hex}")
    landing, table, ckpt = (f"{base}/{n}" for n in ("landing", "table", "checkpoint"))
    _land(spark, landing, 0)
    run_usage_rollup(spark, f"{landing}/*", table, ckpt)
    _land(spark, landing, 1)
    run_usage_rollup(spark, f"{landing}/*", table, ckpt)
    # A rerun with nothing new must change nothing.
    run_usage_rollup(spark, f"{landing}/*", table, ckpt)
    _land(spark, landing, 2)
    run_usage_rollup(spark, f"{landing}/*", table, ckpt)
    got = {(r.uid, r.date): (r.duration_sum, r.n_rows)
           for r in read_usage_rollup(spark, table).collect()}
    assert got == {
        (1, D1): (17.0, 2), (2, D1): (5.0, 1), (1, D2): (3.0, 2),
        (2, D3): (2.0, 2), (3, D3): (0.0, 1),
    }


def test_matches_batch_totals(spark):
    base = work_dir(spark, f"test-stream/run-{uuid.uuid4().hex}")
    landing, table, ckpt = (f"{base}/{n}" for n in ("landing", "table", "checkpoint"))
    for i in range(len(SHARDS)):
        _land(spark, landing, i)
    run_usage_rollup(spark, f"{landing}/*", table, ckpt, files_per_batch=1)
    batch = (spark.read.parquet(f"{landing}/*").groupBy("uid", "date")
             .agg(F.coalesce(F.sum("duration"), F.lit(0.0)).alias("d"), F.count("*").alias("n")))
    expected = {(r.uid, r.date): (r.d, r.n) for r in batch.collect()}
    got = {(r.uid, r.date): (r.duration_sum, r.n_rows)
           for r in read_usage_rollup(spark, table).collect()}
    assert got == expected
