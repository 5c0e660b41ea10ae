"""Loading jobs: read raw tables with explicit schemas, validate, quarantine and write.

Each job writes its clean rows and its quarantine into a fresh run folder
under an output folder (by default a named folder under the session's
shared checkpoint folder); the newest run is the current output, so a rerun
replaces the earlier one without appending. The clean rows are returned
read back. Logs and usage shards may be delimited text, read as ``text`` says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.session import work_dir
from featloom.sources import loaders
from featloom.sources.sinks import new_run
from featloom.sources.tables import (AGE_LABELS, DEVICE_LABELS, OPERATION_COLUMNS, OPERATION_LOG,
                                     RISK_TAGS, TRANSACTION_COLUMNS, TRANSACTION_LOG,
                                     USER_APP_USAGE, DelimitedText, read_table)


def _log_rules(col):
    split, day = col("split"), col("day")
    train_day = (split == "train") & day.between(1, 30)
    test_day = (split == "test") & day.between(31, 61)
    return [
        ("uid is null", col("uid").isNotNull()),
        ("split is not train or test", split.isin("train", "test")),
        ("day outside the split's range", train_day | test_day),
        ("time is not H:MM:SS", col("time").rlike(loaders.TIME_PATTERN)),
    ]


def _load_log(spark: SparkSession, data_dir: str, table: str, columns: list[str],
              out_dir: str | None, text: DelimitedText | None) -> DataFrame:
    raw = text.read(spark, data_dir, table) if text else read_table(spark, data_dir, table)
    valid, quarantine = loaders.split_valid(raw, _log_rules)
    target = new_run(out_dir or work_dir(spark, f"load_{table}"))
    clean_path, _ = loaders.write_outputs(valid, quarantine, target, partition_by=["split"])
    return spark.read.parquet(clean_path).select(*columns)


def load_operation_log(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       text: DelimitedText | None = None) -> DataFrame:
    """The operation log, normalised and validated, written partitioned by split."""
    return _load_log(spark, data_dir, OPERATION_LOG, OPERATION_COLUMNS, out_dir, text)


def load_transaction_log(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None, text: DelimitedText | None = None) -> DataFrame:
    """The transaction log, normalised and validated, written partitioned by split."""
    return _load_log(spark, data_dir, TRANSACTION_LOG, TRANSACTION_COLUMNS, out_dir, text)


def _normalised_sql(table: str, columns: list[str], doubles: set[str]) -> str:
    exprs = []
    for c in columns:
        if c in ("uid", "day", "success"):
            exprs.append(c)
        elif c in doubles:
            exprs.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        else:
            t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
            exprs.append(f"CASE WHEN {t} = '' OR lower({t}) = 'nan' THEN NULL ELSE {t} END AS {c}")
    return f"SELECT {', '.join(exprs)} FROM {table}"


def _valid_log_sql(table: str, columns: list[str], doubles: set[str]) -> str:
    return f"""
SELECT * FROM ({_normalised_sql(table, columns, doubles)})
WHERE uid IS NOT NULL AND split IN ('train', 'test')
  AND ((split = 'train' AND day BETWEEN 1 AND 30) OR (split = 'test' AND day BETWEEN 31 AND 61))
  AND regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"""


LOAD_OPERATION_LOG_SQL = _valid_log_sql(OPERATION_LOG, OPERATION_COLUMNS, set())
LOAD_TRANSACTION_LOG_SQL = _valid_log_sql(TRANSACTION_LOG, TRANSACTION_COLUMNS, {"trans_amt", "bal"})


def load_label_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three label tables as one ``(source, id, label, roster)`` table of valid rows.

    Labels must lie in their domain (fraud tag 0/1, age class 1-6, device sex
    1/2 with age 0-10, both or neither); an id seen twice in one table makes
    all its rows invalid. Training labels and scoring rosters are written
    separately, invalid rows to the quarantine with a reason.
    """
    risk = read_table(spark, data_dir, RISK_TAGS).select(
        F.lit(RISK_TAGS).alias("source"), F.col("uid").cast("string").alias("id"),
        F.col("tag").cast("string").alias("label"),
        F.when(F.col("tag").isNull() | F.col("tag").isin(0, 1), True).alias("_in_domain"))
    age = read_table(spark, data_dir, AGE_LABELS).select(
        F.lit(AGE_LABELS).alias("source"), F.col("uid").cast("string").alias("id"),
        F.col("age").cast("string").alias("label"),
        F.when(F.col("age").isNull() | F.col("age").between(1, 6), True).alias("_in_domain"))
    sex, dage = F.col("sex"), F.col("age")
    both = sex.isNotNull() & dage.isNotNull()
    device = read_table(spark, data_dir, DEVICE_LABELS).select(
        F.lit(DEVICE_LABELS).alias("source"), F.col("device_id").alias("id"),
        F.when(both, F.concat(sex.cast("string"), F.lit("-"), dage.cast("string"))).alias("label"),
        F.when((sex.isNull() & dage.isNull()) | (both & sex.isin(1, 2) & dage.between(0, 10)), True)
        .alias("_in_domain"))
    rows = risk.unionByName(age).unionByName(device)
    counts = rows.groupBy("source", "id").agg(F.count(F.lit(1)).alias("_n"))
    checked = rows.join(counts, ["source", "id"], "left").withColumn("reason", loaders.first_failure([
        ("id is null", F.col("id").isNotNull()),
        ("id occurs more than once", F.col("_n") == 1),
        ("label outside its domain", F.col("_in_domain")),
    ]))
    valid = (checked.where(F.col("reason").isNull())
             .select("source", "id", "label", F.col("label").isNull().alias("roster")))
    quarantine = checked.where(F.col("reason").isNotNull()).select("source", "id", "label", "reason")
    target = new_run(out_dir or work_dir(spark, "load_label_tables"))
    valid.where(~F.col("roster")).write.parquet(f"{target}/training_labels")
    valid.where(F.col("roster")).write.parquet(f"{target}/scoring_rosters")
    quarantine.write.parquet(f"{target}/quarantine")
    return (spark.read.parquet(f"{target}/training_labels")
            .unionByName(spark.read.parquet(f"{target}/scoring_rosters")))


LOAD_LABEL_TABLES_SQL = """
WITH r AS (
  SELECT 'risk_tags' AS source, CAST(uid AS VARCHAR) AS id, CAST(tag AS VARCHAR) AS label,
         tag IS NULL OR tag IN (0, 1) AS ok FROM risk_tags
  UNION ALL
  SELECT 'age_labels', CAST(uid AS VARCHAR), CAST(age AS VARCHAR),
         age IS NULL OR age BETWEEN 1 AND 6 FROM age_labels
  UNION ALL
  SELECT 'device_labels', device_id,
         CASE WHEN sex IS NOT NULL AND age IS NOT NULL
              THEN CAST(sex AS VARCHAR) || '-' || CAST(age AS VARCHAR) END,
         (sex IS NULL AND age IS NULL)
           OR (sex IN (1, 2) AND age BETWEEN 0 AND 10) FROM device_labels),
c AS (SELECT source, id, count(*) AS n FROM r GROUP BY ALL)
SELECT r.source, r.id, r.label, r.label IS NULL AS roster
FROM r JOIN c ON c.source = r.source AND c.id = r.id
WHERE r.id IS NOT NULL AND c.n = 1 AND r.ok"""


def load_app_usage_shards(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None, text: DelimitedText | None = None) -> DataFrame:
    """All usage shards as one validated table with the weekday, written partitioned by date.

    A late row (delivered in a later shard) lands in its own date's
    partition, so the output does not depend on the order of the shards.
    """
    raw = text.read(spark, data_dir, USER_APP_USAGE) if text else read_table(spark, data_dir, USER_APP_USAGE)

    def rules(col):
        return [
            ("uid is null", col("uid").isNotNull()),
            ("appid is empty", col("appid").isNotNull()),
            ("date is null", col("date").isNotNull()),
            ("negative duration", col("duration").isNull() | (col("duration") >= 0)),
            ("negative launch count", col("times").isNull() | (col("times") >= 0)),
        ]

    valid, quarantine = loaders.split_valid(raw.select("uid", "appid", "duration", "times", "date",
                                                       "shard"), rules, nan_text=False)
    valid = valid.withColumn("weekday", F.weekday("date"))
    target = new_run(out_dir or work_dir(spark, "load_app_usage_shards"))
    clean_path, _ = loaders.write_outputs(valid, quarantine, target, partition_by=["date"])
    return spark.read.parquet(clean_path).select(
        "uid", "appid", "duration", "times", F.col("date").cast("date"), "shard", "weekday")


LOAD_APP_USAGE_SHARDS_SQL = """
SELECT uid, appid, duration, times, date, shard, CAST(isodow(date) - 1 AS INTEGER) AS weekday
FROM (SELECT uid, CASE WHEN regexp_replace(appid, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
                       ELSE regexp_replace(appid, '^\\s+|\\s+$', '', 'g') END AS appid,
             duration, times, date, shard FROM user_app_usage)
WHERE uid IS NOT NULL AND appid IS NOT NULL AND date IS NOT NULL
  AND (duration IS NULL OR duration >= 0) AND (times IS NULL OR times >= 0)"""
