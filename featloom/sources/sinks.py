"""Writers: run folders, prediction files, materialised tables, reports.

Every job run writes into a fresh run folder under its output folder
(``run-<time>-<id>``), so nothing written earlier is ever deleted; readers
take the newest run. A rerun therefore replaces the current output without
appending to it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller made itself in this application."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def new_run(base: str) -> str:
    """A fresh, time-ordered run folder under ``base``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base}/run-{stamp}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, base: str, marker: str) -> str | None:
    """The newest run folder under ``base`` holding a complete ``marker`` table."""
    if not path_exists(spark, base):
        return None
    fs, p = _fs(spark, base)
    runs = sorted((s.getPath().getName() for s in fs.listStatus(p)
                   if s.getPath().getName().startswith("run-")), reverse=True)
    for name in runs:
        if path_exists(spark, f"{base}/{name}/{marker}/_SUCCESS"):
            return f"{base}/{name}"
    return None


def read_current(spark: SparkSession, base: str, name: str, complete: str | None = None) -> DataFrame:
    """The ``name`` table of the newest run under ``base`` that holds it and, if given, the table ``complete`` written last."""
    run = latest_run(spark, base, complete or name)
    if run is None:
        raise FileNotFoundError(f"no complete run with {complete or name} under {base}")
    return spark.read.parquet(f"{run}/{name}")


def write_predictions(df: DataFrame, path: str, columns: dict[str, str]) -> None:
    """CSV with a header of the selected, renamed columns."""
    df.selectExpr(*[f"`{src}` AS `{dst}`" for src, dst in columns.items()]) \
        .write.option("header", True).csv(path)


def materialize(spark: SparkSession, base: str, name: str, build: Callable[[], DataFrame],
                refresh: bool, run: str) -> DataFrame:
    """Reuse the newest saved ``name`` table of an earlier run, or build and save it in ``run``.

    Reading the saved table back also cuts the lineage of a wide plan.
    """
    previous = None if refresh else latest_run(spark, base, name)
    if previous is not None:
        return spark.read.parquet(f"{previous}/{name}")
    build().write.parquet(f"{run}/{name}")
    return spark.read.parquet(f"{run}/{name}")


def write_report(spark: SparkSession, path: str, rows: list[tuple[str, float | None]]) -> None:
    """A small (metric, value) table, written as CSV with a header."""
    spark.createDataFrame([(k, None if v is None else float(v)) for k, v in rows],
                          "metric string, value double") \
        .coalesce(1).write.option("header", True).csv(path)
