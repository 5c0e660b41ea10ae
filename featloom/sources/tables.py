"""Names, schemas and readers of the input tables.

Every table is a Parquet file ``<data_dir>/<name>.parquet``; the loaders also take
delimited text. Readers select only the columns a job needs, so the scan prunes the rest.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPERATION_LOG = "operation_log"
TRANSACTION_LOG = "transaction_log"
RISK_TAGS = "risk_tags"
USER_BASIC_INFO = "user_basic_info"
USER_BEHAVIOR_INFO = "user_behavior_info"
USER_APP_ACTIVED = "user_app_actived"
APP_INFO = "app_info"
USER_APP_USAGE = "user_app_usage"
AGE_LABELS = "age_labels"
DEVICE_PACKAGES = "device_packages"
DEVICE_LABELS = "device_labels"

# Log names used in every per-log output.
OPERATION = "operation"
TRANSACTION = "transaction"


_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
          "DOUBLE": T.DoubleType(), "DATE": T.DateType()}


def _schema(spec: str) -> T.StructType:
    """A schema from ``"name TYPE, ..."`` text; every column is nullable."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


OPERATION_SCHEMA = _schema(
    "uid BIGINT, day INT, mode STRING, success INT, time STRING, os STRING, version STRING, "
    "device1 STRING, device2 STRING, device_code1 STRING, device_code2 STRING, device_code3 STRING, "
    "mac1 STRING, mac2 STRING, ip1 STRING, ip2 STRING, wifi STRING, geo_code STRING, "
    "ip1_sub STRING, ip2_sub STRING, split STRING"
)
TRANSACTION_SCHEMA = _schema(
    "uid BIGINT, channel STRING, day INT, time STRING, trans_amt DOUBLE, amt_src1 STRING, "
    "merchant STRING, code1 STRING, code2 STRING, trans_type1 STRING, acc_id1 STRING, "
    "device_code1 STRING, device_code2 STRING, device_code3 STRING, device1 STRING, device2 STRING, "
    "mac1 STRING, ip1 STRING, bal DOUBLE, amt_src2 STRING, acc_id2 STRING, acc_id3 STRING, "
    "geo_code STRING, trans_type2 STRING, market_code STRING, market_type STRING, ip1_sub STRING, "
    "split STRING"
)
RISK_TAGS_SCHEMA = _schema("uid BIGINT, tag INT")
AGE_LABELS_SCHEMA = _schema("uid BIGINT, age INT")
DEVICE_LABELS_SCHEMA = _schema("device_id STRING, sex INT, age INT")
USER_BASIC_INFO_SCHEMA = _schema(
    "uid BIGINT, gender INT, city STRING, phone_type STRING, ram DOUBLE, ram_left DOUBLE, "
    "rom DOUBLE, rom_left DOUBLE, color STRING, font_size DOUBLE, ct STRING, carrier STRING, os STRING"
)
USER_BEHAVIOR_INFO_SCHEMA = _schema(
    "uid BIGINT, times INT, a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE, e DOUBLE, f DOUBLE, g DOUBLE"
)
USER_APP_ACTIVED_SCHEMA = _schema("uid BIGINT, appid STRING")
APP_INFO_SCHEMA = _schema("appid STRING, category STRING")
USER_APP_USAGE_SCHEMA = _schema(
    "uid BIGINT, appid STRING, duration DOUBLE, times INT, date DATE, shard INT"
)
DEVICE_PACKAGES_SCHEMA = _schema("device_id STRING, apps STRING")

SCHEMAS = {
    OPERATION_LOG: OPERATION_SCHEMA,
    TRANSACTION_LOG: TRANSACTION_SCHEMA,
    RISK_TAGS: RISK_TAGS_SCHEMA,
    AGE_LABELS: AGE_LABELS_SCHEMA,
    DEVICE_LABELS: DEVICE_LABELS_SCHEMA,
    USER_BASIC_INFO: USER_BASIC_INFO_SCHEMA,
    USER_BEHAVIOR_INFO: USER_BEHAVIOR_INFO_SCHEMA,
    USER_APP_ACTIVED: USER_APP_ACTIVED_SCHEMA,
    APP_INFO: APP_INFO_SCHEMA,
    USER_APP_USAGE: USER_APP_USAGE_SCHEMA,
    DEVICE_PACKAGES: DEVICE_PACKAGES_SCHEMA,
}

OPERATION_COLUMNS = OPERATION_SCHEMA.fieldNames()
TRANSACTION_COLUMNS = TRANSACTION_SCHEMA.fieldNames()


@dataclass(frozen=True)
class DelimitedText:
    """Tables as text files ``<data_dir>/<name><suffix>``, or folders of such files.

    A ``header`` has to name the table's columns; without one, they stand in the order of the schema. Texts
    with delimiters, quotes or line breaks stand in double quotes, quotes in them are doubled, and all
    else is kept as it is. Empty fields, and numbers that can't be read, are null. As a quoted text may
    hold line breaks, one task reads a whole file: deliver large tables in many files.
    """

    suffix: str = ".csv"
    sep: str = ","
    header: bool = True

    def _options(self) -> dict[str, str | bool]:
        return {"sep": self.sep, "lineSep": "\n", "header": self.header, "quote": '"', "escape": '"',
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

    def read(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        return spark.read.csv(os.path.join(data_dir, name + self.suffix), SCHEMAS[name], multiLine=True,
                              enforceSchema=not self.header, **self._options())

    def write(self, df: DataFrame, data_dir: str, name: str) -> None:
        """Write ``df`` in this form; NaN is an empty field like null."""
        numbers = {f.name: F.nanvl(f.name, F.lit(None)) for f in df.schema if isinstance(f.dataType, T.DoubleType)}
        df.withColumns(numbers).write.csv(os.path.join(data_dir, name + self.suffix), emptyValue="", **self._options())


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


# A table with this many splits is read as it is, however many cores there are.
SPREAD_PARTITIONS = 32
# Rows of a split above which a table is spread further, so that a task's memory doesn't grow with the table.
SPREAD_ROWS = 250_000
# Spark writes a shuffle into up to so many partitions straight to disk; for more it gathers a whole split in memory.
MOST_SPREAD = 200


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than ``SPREAD_PARTITIONS`` or the cluster's cores, or too large ones.

    A small file is read as one split, and a job that expands each row many
    times would then run in one task. A large file's splits hold more rows the better it is compressed, so
    they are dealt by a row's place: dealing rows in turn would first sort a whole split in memory.
    Inputs that already have enough partitions are returned unchanged, without a shuffle.
    """
    cores = min(df.sparkSession.sparkContext.defaultParallelism, SPREAD_PARTITIONS)
    wanted = max(cores, min(-(-df.count() // SPREAD_ROWS), MOST_SPREAD))
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.withColumn("_place", F.monotonically_increasing_id()).repartition(wanted, "_place").drop("_place")


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None, spread_rows: bool = True) -> DataFrame:
    """Read one table with its declared schema, keeping only ``columns``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return spread(df) if spread_rows else df


def read_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Both event logs keyed by log name."""
    return {
        OPERATION: read_table(spark, data_dir, OPERATION_LOG),
        TRANSACTION: read_table(spark, data_dir, TRANSACTION_LOG),
    }
