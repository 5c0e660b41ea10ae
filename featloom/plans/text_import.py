"""Import delimited text files as typed tables, with an account of every column's content.

An import writes all its tables into one run folder and the account last. ``imported_table`` reads from
the newest run with an account, so readers change from one whole import to the next at once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featloom.session import work_dir
from featloom.sources.sinks import new_run, read_current
from featloom.sources.tables import DelimitedText

CONTENT = "content"


def _measure(field: T.StructField) -> Column:
    """What adds up to a column's total: a number itself, a text's length, a date's days since 1970."""
    if isinstance(field.dataType, T.StringType):
        return F.length(field.name)
    return F.unix_date(field.name) if isinstance(field.dataType, T.DateType) else F.col(field.name)


def column_content(df: DataFrame, source: str) -> DataFrame:
    """``(source, attribute, n_rows, n_null, n_distinct, total)`` of each column, in one shuffle of value counts."""
    entries = []
    for field in df.schema:
        # Adding 0.0 makes one value of 0.0 and -0.0.
        value = F.col(field.name) + 0.0 if isinstance(field.dataType, T.DoubleType) else F.col(field.name)
        entries.append(F.struct(F.lit(field.name).alias("attribute"), value.cast("string").alias("value"),
                                _measure(field).cast("double").alias("measure")))
    per_value = (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
                 .groupBy("attribute", "value").agg(F.count("*").alias("n"), F.first("measure").alias("measure")))
    return per_value.groupBy(F.lit(source).alias("source"), "attribute").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"), F.sum(F.col("n") * F.col("measure")).alias("total"))


def import_text_tables(spark: SparkSession, text_dir: str, forms: Mapping[str, DelimitedText],
                       out_dir: str | None = None) -> DataFrame:
    """Import each table of ``forms`` from its text files; returns the account of all columns.

    Tables keep every row and text as they are, but empty text is null. A rerun replaces what readers see.
    """
    run = new_run(out_dir or work_dir(spark, "text_import"))
    parts = []
    for name, form in forms.items():
        table = form.read(spark, text_dir, name)
        texts = {f.name: F.nullif(f.name, F.lit("")) for f in table.schema if isinstance(f.dataType, T.StringType)}
        table.withColumns(texts).write.parquet(f"{run}/{name}")
        parts.append(column_content(spark.read.parquet(f"{run}/{name}"), name))
    reduce(DataFrame.unionByName, parts).write.parquet(f"{run}/{CONTENT}")
    return spark.read.parquet(f"{run}/{CONTENT}")


def imported_table(spark: SparkSession, name: str, out_dir: str | None = None) -> DataFrame:
    """A table of the newest whole import."""
    return read_current(spark, out_dir or work_dir(spark, "text_import"), name, CONTENT)


def column_content_sql(tables: Mapping[str, T.StructType]) -> str:
    parts = []
    for name, schema in tables.items():
        for field in schema:
            c, total = f'"{field.name}"', f'"{field.name}"'
            if isinstance(field.dataType, T.DoubleType):
                c = total = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} + 0.0 END"
            elif isinstance(field.dataType, T.StringType):
                c = f"nullif({c}, '')"
                total = f"length({c})"
            elif isinstance(field.dataType, T.DateType):
                total = f"date_diff('day', DATE '1970-01-01', {c})"
            parts.append(f"SELECT '{name}' AS source, '{field.name}' AS attribute, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
                         f"count(DISTINCT {c}) AS n_distinct, CAST(sum({total}) AS DOUBLE) AS total FROM {name}")
    return " UNION ALL ".join(parts)
