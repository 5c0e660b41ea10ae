"""Daily app-usage roll-ups over all usage shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.sources.tables import USER_APP_USAGE, read_table


def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USER_APP_USAGE)


def duration_by_date(df: DataFrame) -> DataFrame:
    """Total usage time (0 when all null) and rows per owner and calendar date."""
    return df.groupBy("uid", "date").agg(
        F.coalesce(F.sum("duration"), F.lit(0.0)).alias("duration_sum"),
        F.count(F.lit(1)).alias("n_rows"))


def usage_duration_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's total app usage time per calendar date; late rows count under their date."""
    return duration_by_date(_usage(spark, data_dir).select("uid", "date", "duration"))


USAGE_DURATION_BY_DATE_SQL = """
SELECT uid, date, coalesce(sum(duration), 0.0) AS duration_sum, count(*) AS n_rows
FROM user_app_usage GROUP BY uid, date"""


def usage_duration_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's total app usage time per day of the week (Monday = 0)."""
    df = _usage(spark, data_dir).select("uid", F.weekday("date").alias("weekday"), "duration")
    return df.groupBy("uid", "weekday").agg(
        F.coalesce(F.sum("duration"), F.lit(0.0)).alias("duration_sum"))


USAGE_DURATION_BY_WEEKDAY_SQL = """
SELECT uid, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       coalesce(sum(duration), 0.0) AS duration_sum
FROM user_app_usage GROUP BY uid, isodow(date)"""


def usage_duration_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's total usage time, launches and active dates per app."""
    df = _usage(spark, data_dir).select("uid", "appid", "duration", "times", "date")
    return df.groupBy("uid", "appid").agg(
        F.coalesce(F.sum("duration"), F.lit(0.0)).alias("duration_sum"),
        F.coalesce(F.sum("times"), F.lit(0)).cast("long").alias("times_sum"),
        F.count_distinct("date").alias("n_days"))


USAGE_DURATION_BY_APP_SQL = """
SELECT uid, appid, coalesce(sum(duration), 0.0) AS duration_sum,
       CAST(coalesce(sum(times), 0) AS BIGINT) AS times_sum, count(DISTINCT date) AS n_days
FROM user_app_usage GROUP BY uid, appid"""


def daily_app_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct apps each owner used on each date, sorted and joined by spaces.

    A group is one owner's day, bounded by the apps on one device.
    """
    df = _usage(spark, data_dir).select("uid", "date", "appid")
    return df.groupBy("uid", "date").agg(F.array_sort(F.collect_set("appid")).alias("_apps")).select(
        "uid", "date", F.array_join("_apps", " ").alias("apps"),
        F.size("_apps").cast("long").alias("n_apps"))


DAILY_APP_LISTS_SQL = """
SELECT uid, date, coalesce(string_agg(DISTINCT appid, ' ' ORDER BY appid), '') AS apps,
       count(DISTINCT appid) AS n_apps
FROM user_app_usage GROUP BY uid, date"""


def usage_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three usage roll-ups (per date, per weekday, per app) in one grouping-sets pass.

    One scan and one shuffle instead of three. ``rollup`` names the grouping
    and ``key`` holds the date (ISO text), the weekday (Monday = 0) or the app
    id; ``duration_sum`` is 0 when every duration of the group is null.
    """
    df = _usage(spark, data_dir).select(
        "uid", F.col("date").cast("string").alias("date"),
        F.weekday("date").cast("string").alias("weekday"), "appid", "duration")
    sets = df.groupingSets([["uid", "date"], ["uid", "weekday"], ["uid", "appid"]],
                           "uid", "date", "weekday", "appid")
    out = sets.agg(F.coalesce(F.sum("duration"), F.lit(0.0)).alias("duration_sum"),
                   F.grouping_id().alias("_g"))
    # grouping_id bits follow (uid, date, weekday, appid): 1 = column rolled up.
    rollup = (F.when(F.col("_g") == 3, F.lit("date")).when(F.col("_g") == 5, F.lit("weekday"))
              .otherwise(F.lit("app")))
    key = F.coalesce(F.col("date"), F.col("weekday"), F.col("appid"))
    return out.select(rollup.alias("rollup"), "uid", key.alias("key"), "duration_sum")


USAGE_ROLLUPS_SQL = """
SELECT 'date' AS rollup, uid, CAST(date AS VARCHAR) AS key,
       coalesce(sum(duration), 0.0) AS duration_sum
FROM user_app_usage GROUP BY uid, date
UNION ALL
SELECT 'weekday', uid, CAST(isodow(date) - 1 AS VARCHAR), coalesce(sum(duration), 0.0)
FROM user_app_usage GROUP BY uid, isodow(date)
UNION ALL
SELECT 'app', uid, appid, coalesce(sum(duration), 0.0)
FROM user_app_usage GROUP BY uid, appid"""
