"""Long-form reshaping: one row per (keys, attribute, value)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_long(df: DataFrame, ids: Sequence[str], attrs: Sequence[str],
            attr_col: str = "attribute", value_col: str = "value",
            cast: str | None = "string", value_exprs: dict[str, Column] | None = None) -> DataFrame:
    """Unpivot ``attrs`` into ``(ids..., attribute, value)`` rows, nulls kept.

    Values are cast to a common type (text by default). ``value_exprs`` may
    give a derived expression for an attribute instead of the plain column.
    """
    value_exprs = value_exprs or {}
    plain = [a for a in attrs if a not in value_exprs]
    cols = [F.expr(f"CAST(`{a}` AS {cast}) AS `{a}`" if cast else f"`{a}`") for a in plain]
    for a in attrs:
        if a in value_exprs:
            expr = value_exprs[a]
            cols.append((expr.cast(cast) if cast else expr).alias(a))
    wide = df.select(*[F.col(i) for i in ids], *cols)
    return wide.unpivot(list(ids), list(attrs), attr_col, value_col)


def sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_value(value) -> str:
    return sql_text(value) if isinstance(value, str) else repr(value)


def literal_array(values: Sequence) -> Column:
    """An array literal, used to fan a row out over a fixed list (built in one call)."""
    return F.expr("array(" + ", ".join(sql_value(v) for v in values) + ")")


def join_per_value(rows: DataFrame, stats: DataFrame, keys: Sequence[str], value: str,
                   how: str = "inner") -> DataFrame:
    """Join statistics per value to rows so that Spark can split a very common value.

    Spark splits a skewed join only if it shuffles both sides for it. Statistics
    that were just grouped by the join keys would stay where they are, so one
    of the keys is computed anew.
    """
    anew = F.concat(value, F.lit("")).cast(stats.schema[value].dataType)
    return rows.join(stats.withColumn(value, anew), list(keys), how)
