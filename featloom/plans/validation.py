"""Folds, hold-out splits and multiclass evaluation of the labelled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions import columns as C
from featloom.operators import folds
from featloom.sources.tables import (AGE_LABELS, DEVICE_LABELS, RISK_TAGS, USER_APP_ACTIVED,
                                     read_table)

RISK_FOLDS = 5
AGE_FOLDS = 10


def risk_folds(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Tagged accounts with their stratified fold (5 folds)."""
    tagged = (read_table(spark, data_dir, RISK_TAGS).where(F.col("tag").isNotNull())
              .select("uid", F.col("tag").alias("label")))
    return folds.stratified_folds(tagged, "uid", "label", RISK_FOLDS, seed)


def age_folds(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Labelled device owners with their stratified fold (10 folds)."""
    labelled = (read_table(spark, data_dir, AGE_LABELS).where(F.col("age").isNotNull())
                .select("uid", F.col("age").alias("label")))
    return folds.stratified_folds(labelled, "uid", "label", AGE_FOLDS, seed)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced folds: five for fraud tags, ten for age classes."""
    risk = risk_folds(spark, data_dir).select(F.lit("risk").alias("task"), "uid", "label", "fold")
    age = age_folds(spark, data_dir).select(F.lit("age").alias("task"), "uid", "label", "fold")
    return risk.unionByName(age)


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Labelled devices split 70/30 into training and hold-out parts by a seeded hash."""
    labelled = (read_table(spark, data_dir, DEVICE_LABELS)
                .where(F.col("sex").isNotNull() & F.col("age").isNotNull()).select("device_id"))
    return folds.holdout_split(labelled, "device_id", 0.3, seed).select("device_id", "holdout")


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and MSE of a list-length rule against the age classes, per class and overall.

    The rule predicts ``1 + (m mod 6)`` with m the number of elements of the
    owner's packed app list (0 without a list).
    """
    labels = read_table(spark, data_dir, AGE_LABELS).where(F.col("age").isNotNull())
    lists = read_table(spark, data_dir, USER_APP_ACTIVED).select(
        "uid", F.size(C.split_list("appid", "#", keep_empty=True)).alias("m"))
    pred = (labels.join(lists, "uid", "left")
            .withColumn("pred", 1 + F.coalesce(F.col("m"), F.lit(0)) % 6))
    return pred.rollup("age").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("pred") == F.col("age")).cast("double")).alias("accuracy"),
        F.avg(F.pow(F.col("pred") - F.col("age"), 2)).alias("mse"))


MULTICLASS_METRICS_SQL = """
WITH p AS (SELECT a.uid, a.age, 1 + coalesce(len(string_split(u.appid, '#')), 0) % 6 AS pred
           FROM age_labels a LEFT JOIN user_app_actived u USING (uid) WHERE a.age IS NOT NULL)
SELECT age, count(*) AS n, avg(CAST(pred = age AS DOUBLE)) AS accuracy,
       avg(pow(pred - age, 2)) AS mse
FROM p GROUP BY ROLLUP (age)"""
