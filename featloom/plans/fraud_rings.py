"""Rings of accounts that are connected through shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.columns import PLACEHOLDER_MAC
from featloom.operators.components import sharing_components
from featloom.session import checkpoint_dir
from featloom.sources.tables import OPERATION_LOG, RISK_TAGS, TRANSACTION_LOG, read_table

DEVICE = ["device_code1", "device_code2", "mac1"]


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account that shares a device with others, with its ring's size, devices and known fraud.

    A device is the triple of its codes and MAC, none of them missing or a placeholder; both logs count. A
    ring holds all accounts connected through devices, however long the chain, and is named by its smallest one.
    """
    checkpoint_dir(spark)
    rows = [read_table(spark, data_dir, log, ["uid", *DEVICE]) for log in (OPERATION_LOG, TRANSACTION_LOG)]
    known = [F.col(c) != "" for c in DEVICE]
    used = (rows[0].unionByName(rows[1]).where(known[0] & known[1] & known[2] & (F.col("mac1") != PLACEHOLDER_MAC))
            # Lengths keep apart triples that read the same when joined.
            .select("uid", F.concat_ws(":", F.length(DEVICE[0]), F.length(DEVICE[1]), *DEVICE).alias("device")).distinct().checkpoint())
    members, devices = sharing_components(used, "uid", "device")
    tagged = members.join(read_table(spark, data_dir, RISK_TAGS), "uid", "left")
    rings = tagged.groupBy("component").agg(F.count("*").alias("n_accounts"), F.count("tag").alias("n_tagged"),
                                            F.count(F.when(F.col("tag") == 1, 1)).alias("n_fraud")).join(devices, "component")
    return members.join(rings, "component").select(
        "uid", F.col("component").alias("ring"), "n_accounts", F.col("n_values").alias("n_devices"), "n_tagged", "n_fraud")


FRAUD_RINGS_SQL = f"""
WITH RECURSIVE d AS (
  SELECT DISTINCT uid, device_code1 AS a, device_code2 AS b, mac1 AS m
  FROM (SELECT uid, device_code1, device_code2, mac1 FROM operation_log
        UNION ALL SELECT uid, device_code1, device_code2, mac1 FROM transaction_log)
  WHERE device_code1 <> '' AND device_code2 <> '' AND mac1 <> '' AND mac1 <> '{PLACEHOLDER_MAC}'),
l AS (SELECT DISTINCT x.uid AS u, y.uid AS v FROM d x JOIN d y USING (a, b, m) WHERE x.uid <> y.uid),
reach AS (SELECT u, u AS v FROM l UNION SELECT reach.u, l.v FROM reach JOIN l ON reach.v = l.u),
ring AS (SELECT u AS uid, min(v) AS ring FROM reach GROUP BY u)
SELECT uid, ring, n_accounts, n_devices, n_tagged, n_fraud FROM ring JOIN (
  SELECT ring, count(DISTINCT uid) AS n_accounts, count(DISTINCT (a, b, m)) AS n_devices,
         count(DISTINCT uid) FILTER (WHERE tag IS NOT NULL) AS n_tagged, count(DISTINCT uid) FILTER (WHERE tag = 1) AS n_fraud
  FROM ring JOIN d USING (uid) LEFT JOIN risk_tags USING (uid) GROUP BY ring) USING (ring)"""
