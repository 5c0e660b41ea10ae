"""Per-account profile jobs over the operation and transaction logs.

Train and test rows are taken together; outputs carry a ``log`` column
(``operation`` or ``transaction``) where both logs contribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featloom.functions import columns as C
from featloom.operators import aggregates, enrich
from featloom.operators.reshape import to_long
from featloom.plans import presets
from featloom.plans.sqltext import (cast_list, flag_sql, geohash_table, hour_bin_sql, hour_sql,
                                    unpivot, values_table)
from featloom.session import work_dir
from featloom.sources.sinks import new_run
from featloom.sources.tables import (OPERATION, OPERATION_COLUMNS, OPERATION_LOG, TRANSACTION,
                                     TRANSACTION_COLUMNS, TRANSACTION_LOG, read_table)

LOG_TABLES = {OPERATION: OPERATION_LOG, TRANSACTION: TRANSACTION_LOG}
LOG_COLUMNS = {OPERATION: OPERATION_COLUMNS, TRANSACTION: TRANSACTION_COLUMNS}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_log(log: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(log).alias("log"), "*")


def _both_logs_sql(per_log) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({per_log(log, LOG_TABLES[log])})"
                                for log in LOG_TABLES)


# --- enrichment and geography ------------------------------------------------------------

def enrich_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operation with hour, hour bin, geohash prefix and centre, brand, version and flags."""
    return enrich.enrich_operations(read_table(spark, data_dir, OPERATION_LOG))


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with hour, hour bin, geohash prefix and centre, brand and flags."""
    return enrich.enrich_transactions(read_table(spark, data_dir, TRANSACTION_LOG))


def _enriched_sql(log: str, table: str) -> str:
    geo = geohash_table(f"SELECT geo_code FROM {table}")
    common = (f"o.uid, o.day, o.split, o.hour, {hour_bin_sql('o.hour')} AS hour_bin, "
              f"substr(o.geo_code, 1, 2) AS geo_prefix, g.latitude, g.longitude, "
              f"split_part(o.device2, ' ', 1) AS brand")
    if log == OPERATION:
        extra = (f"coalesce(split_part(o.version, '.', 1), '-1') AS main_version, "
                 f"{flag_sql('o.mac1', C.PLACEHOLDER_MAC)} AS mac1_flag, "
                 f"{flag_sql('o.mac2', C.PLACEHOLDER_MAC)} AS mac2_flag, "
                 f"{flag_sql('o.device_code3', C.PLACEHOLDER_DEVICE_CODE)} AS device_code3_flag")
        head = common
    else:
        extra = (f"{flag_sql('o.mac1', C.PLACEHOLDER_MAC)} AS mac1_flag, "
                 f"{flag_sql('o.bal', C.PLACEHOLDER_BALANCE)} AS bal_flag")
        head = common.replace("o.split, o.hour", "o.split, o.trans_amt, o.bal, o.hour")
    return (f"SELECT {head}, {extra} FROM (SELECT *, {hour_sql()} AS hour FROM {table}) o "
            f"LEFT JOIN {geo} g ON g.geo_code = o.geo_code")


ENRICH_OPERATIONS_SQL = _enriched_sql(OPERATION, OPERATION_LOG)
ENRICH_TRANSACTIONS_SQL = _enriched_sql(TRANSACTION, TRANSACTION_LOG)


def geohash_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude of the cell centre of every distinct geohash in either log."""
    codes = _union([read_table(spark, data_dir, t, ["geo_code"]) for t in LOG_TABLES.values()])
    codes = codes.where(F.col("geo_code").isNotNull()).distinct()
    centre = C.geohash_decode("geo_code")
    return codes.select("geo_code", centre["latitude"].alias("latitude"),
                        centre["longitude"].alias("longitude"))


GEOHASH_CENTRES_SQL = "SELECT * FROM " + geohash_table(
    f"SELECT geo_code FROM {OPERATION_LOG} UNION ALL SELECT geo_code FROM {TRANSACTION_LOG}")


def _located(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    df = read_table(spark, data_dir, LOG_TABLES[log], ["uid", "day", "geo_code"])
    return enrich.with_coordinates(df)


def user_geo_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each account's activity spreads, per log, from decoded geohash centres."""
    return _union([_with_log(log, enrich.geo_extent(_located(spark, data_dir, log), "uid"))
                   for log in LOG_TABLES])


def _geo_rows_sql(table: str) -> str:
    return (f"SELECT o.uid, o.day, g.latitude, g.longitude FROM {table} o "
            f"JOIN {geohash_table(f'SELECT geo_code FROM {table}')} g ON g.geo_code = o.geo_code "
            f"WHERE g.latitude IS NOT NULL")


USER_GEO_EXTENT_SQL = _both_logs_sql(lambda log, table: f"""
SELECT '{log}' AS log, uid, max(latitude) AS lat_max, min(latitude) AS lat_min,
       stddev_samp(latitude) AS lat_std, max(latitude) - min(latitude) AS lat_range,
       max(longitude) AS lon_max, min(longitude) AS lon_min,
       stddev_samp(longitude) AS lon_std, max(longitude) - min(longitude) AS lon_range
FROM ({_geo_rows_sql(table)}) GROUP BY uid""")


def user_daily_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's daily coordinate range, summarised over its days, per log."""
    return _union([_with_log(log, enrich.daily_movement(_located(spark, data_dir, log), "uid"))
                   for log in LOG_TABLES])


USER_DAILY_MOVEMENT_SQL = _both_logs_sql(lambda log, table: f"""
SELECT '{log}' AS log, uid, max(lat_day) AS lat_move_max, stddev_samp(lat_day) AS lat_move_std,
       avg(lat_day) AS lat_move_mean, max(lon_day) AS lon_move_max,
       stddev_samp(lon_day) AS lon_move_std, avg(lon_day) AS lon_move_mean
FROM (SELECT uid, day, max(latitude) - min(latitude) AS lat_day,
             max(longitude) - min(longitude) AS lon_day
      FROM ({_geo_rows_sql(table)}) GROUP BY uid, day)
GROUP BY uid""")


# --- counts and distinct counts ----------------------------------------------------------

def _profiled_columns(log: str) -> list[str]:
    return [c for c in LOG_COLUMNS[log] if c not in ("uid", "split")]


def user_attribute_nunique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and log column: non-null rows and exact distinct non-null values."""
    parts = []
    for log, table in LOG_TABLES.items():
        df = read_table(spark, data_dir, table)
        parts.append(_with_log(log, aggregates.attribute_nunique(df, "uid", _profiled_columns(log))))
    return _union(parts)


def _text_cast_sql(table: str, log: str) -> str:
    doubles = {"trans_amt", "bal"}
    cols = []
    for c in _profiled_columns(log):
        expr = f"CASE WHEN {c} = 0 THEN 0.0 ELSE {c} END" if c in doubles else c
        cols.append(f"CAST({expr} AS VARCHAR) AS {c}")
    return f"SELECT uid, {', '.join(cols)} FROM {table}"


USER_ATTRIBUTE_NUNIQUE_SQL = _both_logs_sql(lambda log, table: f"""
SELECT '{log}' AS log, uid, attribute, count(value) AS n_nonnull,
       count(DISTINCT value) AS n_distinct
FROM ({unpivot('', ['uid'], _profiled_columns(log), include_nulls=True,
               source=_text_cast_sql(table, log))})
GROUP BY uid, attribute""")


def approx_user_nunique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and log column: approximate distinct non-null values (HyperLogLog)."""
    parts = []
    for log, table in LOG_TABLES.items():
        df = read_table(spark, data_dir, table)
        parts.append(_with_log(log, aggregates.approx_attribute_nunique(df, "uid", _profiled_columns(log))))
    return _union(parts)


def user_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's failed and successful operations (rows with a known mode)."""
    df = read_table(spark, data_dir, OPERATION_LOG, ["uid", "mode", "success"])
    known = F.col("mode").isNotNull()
    return df.groupBy("uid").agg(
        F.count(F.when(known & (F.col("success") == 0), 1)).alias("fail_cnt"),
        F.count(F.when(known & (F.col("success") == 1), 1)).alias("success_cnt"))


USER_OUTCOME_COUNTS_SQL = """
SELECT uid, count(*) FILTER (WHERE success = 0 AND mode IS NOT NULL) AS fail_cnt,
       count(*) FILTER (WHERE success = 1 AND mode IS NOT NULL) AS success_cnt
FROM operation_log GROUP BY uid"""


def log_counts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rows per account in the operation log and in the transaction log."""
    op = read_table(spark, data_dir, OPERATION_LOG, ["uid"]).groupBy("uid").agg(
        F.count(F.lit(1)).alias("op_cnt"))
    tr = read_table(spark, data_dir, TRANSACTION_LOG, ["uid"]).groupBy("uid").agg(
        F.count(F.lit(1)).alias("trans_cnt"))
    return op, tr


def user_activity_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations and payments per account, their difference and smoothed ratio."""
    op, tr = log_counts(spark, data_dir)
    both = op.join(tr, "uid", "full")
    return both.select(
        "uid", "op_cnt", "trans_cnt", (F.col("op_cnt") - F.col("trans_cnt")).alias("cnt_diff"),
        ((F.col("op_cnt") + 0.1) / (F.col("trans_cnt") + 0.1)).alias("cnt_ratio"))


USER_ACTIVITY_CONTRAST_SQL = """
WITH op AS (SELECT uid, count(*) AS op_cnt FROM operation_log GROUP BY uid),
tr AS (SELECT uid, count(*) AS trans_cnt FROM transaction_log GROUP BY uid)
SELECT coalesce(op.uid, tr.uid) AS uid, op_cnt, trans_cnt, op_cnt - trans_cnt AS cnt_diff,
       (op_cnt + 0.1) / (trans_cnt + 0.1) AS cnt_ratio
FROM op FULL OUTER JOIN tr ON op.uid = tr.uid"""


def user_value_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form cross-tab of each account's payments by channel, type and market type."""
    df = read_table(spark, data_dir, TRANSACTION_LOG, ["uid", "day", *presets.CROSSTAB_ATTRS])
    return aggregates.crosstab_long(df, "uid", presets.CROSSTAB_ATTRS, "day")


USER_VALUE_CROSSTAB_SQL = f"""
SELECT uid, attribute, value, count(day) AS n
FROM ({unpivot('transaction_log', ['uid', 'day'], presets.CROSSTAB_ATTRS)})
GROUP BY uid, attribute, value"""


# --- numeric profiles and category cells -------------------------------------------------

def user_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and numeric column: counts, extremes, sum, mean, std, median, corrected skew."""
    parts = []
    for log, table in LOG_TABLES.items():
        cols = presets.NUMERIC_COLUMNS[log]
        raw = [c for c in cols if c != "hour"]
        df = read_table(spark, data_dir, table, ["uid", "time", *raw])
        long = to_long(df, ["uid"], cols, attr_col="column", value_col="x", cast="double",
                       value_exprs={"hour": C.hour_of("time")})
        parts.append(_with_log(log, aggregates.numeric_profile(long, ["uid", "column"])))
    return _union(parts)


def _numeric_sql(log: str, table: str) -> str:
    cols = presets.NUMERIC_COLUMNS[log]
    select = ", ".join(f"CAST({hour_sql() if c == 'hour' else c} AS DOUBLE) AS {c}" for c in cols)
    long = unpivot("", ["uid"], cols, name="col", value="x", include_nulls=True,
                   source=f"SELECT uid, {select} FROM {table}")
    return f"""
SELECT '{log}' AS log, uid, col AS "column", count(x) AS n, count(DISTINCT x) AS n_distinct,
       max(x) AS max, min(x) AS min, sum(x) AS sum, avg(x) AS mean, stddev_samp(x) AS std,
       quantile_cont(x, 0.5) AS median,
       CASE WHEN count(x) < 3 THEN NULL WHEN max(x) = min(x) THEN 0.0 ELSE skewness(x) END AS skew
FROM ({long}) GROUP BY uid, col"""


USER_NUMERIC_PROFILE_SQL = _both_logs_sql(_numeric_sql)


def user_category_cell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and categorical column: statistics of its rows-per-value counts."""
    parts = []
    for log, table in LOG_TABLES.items():
        attrs = presets.CELL_ATTRS[log]
        wide = _cell_frame(read_table(spark, data_dir, table), log)
        long = to_long(wide, ["uid"], attrs)
        parts.append(_with_log(log, aggregates.cell_stats(long, ["uid", "attribute"])))
    return _union(parts)


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(log, uid, attribute, value)``: each non-null categorical value of each log row."""
    return _union([_with_log(log, to_long(_cell_frame(read_table(spark, data_dir, table), log), ["uid"],
                                          presets.CELL_ATTRS[log]))
                   for log, table in LOG_TABLES.items()]).where(F.col("value").isNotNull())


def user_category_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(log, uid, attribute, value, n)``: how many of an account's log rows have each non-null category.

    Also written as one row per account with a column ``<log>_<attribute>_<value>`` for each category of either
    split, 0 where the account has none. Counts are collapsed by account and category before they are pivoted.
    """
    run = new_run(out_dir or work_dir(spark, "user_category_counts"))
    (category_values(spark, data_dir).groupBy("log", "uid", "attribute", "value").agg(F.count("*").alias("n"))
     .write.parquet(f"{run}/counts"))
    counts = spark.read.parquet(f"{run}/counts")
    names = counts.select("uid", F.concat_ws("_", "log", "attribute", "value").alias("name"), "n")
    columns = [r["name"] for r in names.select("name").distinct().orderBy("name").collect()]
    names.groupBy("uid").pivot("name", columns).agg(F.sum("n")).fillna(0).write.parquet(f"{run}/wide")
    return counts


def _cell_frame(df: DataFrame, log: str) -> DataFrame:
    """Raw and derived categorical columns of a log, one row per log row."""
    hour = C.hour_of("time")
    derived = {"hour": hour, "hour_bin": C.hour_bin(hour),
               "mac1_flag": C.flag_equals("mac1", C.PLACEHOLDER_MAC)}
    if log == OPERATION:
        derived["mac2_flag"] = C.flag_equals("mac2", C.PLACEHOLDER_MAC)
        derived["device_code3_flag"] = C.flag_equals("device_code3", C.PLACEHOLDER_DEVICE_CODE)
    else:
        derived["bal_flag"] = C.flag_equals("bal", C.PLACEHOLDER_BALANCE)
    cols = [derived[a].alias(a) if a in derived else F.col(a) for a in presets.CELL_ATTRS[log]]
    return df.select("uid", *cols)


def _category_values_sql(table: str, log: str) -> str:
    attrs = presets.CELL_ATTRS[log]
    h = hour_sql()
    derived = {"hour": h, "hour_bin": hour_bin_sql(h),
               "mac1_flag": flag_sql("mac1", C.PLACEHOLDER_MAC),
               "mac2_flag": flag_sql("mac2", C.PLACEHOLDER_MAC),
               "device_code3_flag": flag_sql("device_code3", C.PLACEHOLDER_DEVICE_CODE),
               "bal_flag": flag_sql("bal", C.PLACEHOLDER_BALANCE)}
    select = ", ".join(f"CAST({derived.get(a, a)} AS VARCHAR) AS {a}" for a in attrs)
    return unpivot("", ["uid"], attrs, source=f"SELECT uid, {select} FROM {table}")


def _cells_sql(log: str, table: str) -> str:
    long = _category_values_sql(table, log)
    return f"""
SELECT '{log}' AS log, uid, attribute, count(*) AS n_cells, avg(cell) AS cell_mean,
       stddev_samp(cell) AS cell_std, max(cell) AS cell_max, min(cell) AS cell_min,
       quantile_cont(cell, 0.5) AS cell_median, max(cell) - min(cell) AS cell_range
FROM (SELECT uid, attribute, value, count(*) AS cell FROM ({long}) GROUP BY ALL)
GROUP BY uid, attribute"""


USER_CATEGORY_CELL_STATS_SQL = _both_logs_sql(_cells_sql)


def approx_amount_quantiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 10000) -> DataFrame:
    """Each account's payment amount quartiles within a rank error of n / ``accuracy``."""
    df = read_table(spark, data_dir, TRANSACTION_LOG, ["uid", "trans_amt"])
    q = F.percentile_approx("trans_amt", [0.25, 0.5, 0.75], accuracy)
    return (df.where(F.col("trans_amt").isNotNull()).groupBy("uid")
            .agg(F.count("trans_amt").alias("n"), q.alias("_q"))
            .select("uid", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


USER_CATEGORY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{log}' AS log, uid, attribute, value, count(*) AS n FROM ({_category_values_sql(table, log)}) "
    f"WHERE value IS NOT NULL GROUP BY ALL" for log, table in LOG_TABLES.items())
