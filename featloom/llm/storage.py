"""Intermediate results in the cluster's shared folder, and the size of batches sent to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featloom.session import checkpoint_dir


def kept(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the folder of ``spark.checkpoint.dir``, where no lost executor takes it along."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def hold_text_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send at most ``rows`` texts at once to Python; Spark's default of 10,000 long texts takes hundreds of megabytes."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)
