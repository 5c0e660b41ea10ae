"""Validated loading: read with a schema, normalise, split valid rows from quarantined ones, write.

Each rule is a boolean column; a row's quarantine reason is the first rule
it breaks. Valid rows are written partitioned into a fresh run folder (the
newest run is the current output); quarantined rows keep their original
values next to the reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A time of day: H:MM:SS or HH:MM:SS with hour 0-23 and minutes and seconds 0-59.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# White space trimmed from text values: every character below U+3001 that str.isspace accepts.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def normalise_missing(df: DataFrame) -> DataFrame:
    """Trim text; empty text or 'nan' in any case becomes null; NaN numbers become null."""
    return df.select(*[_normalised_expr(df, c).alias(c) for c in df.columns])


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first rule a row breaks, or null when it passes all.

    A rule that evaluates to null (a null input) counts as broken.
    """
    reason = F.lit(None).cast("string")
    for name, ok in reversed(list(rules)):
        reason = F.when(F.coalesce(ok, F.lit(False)), reason).otherwise(F.lit(name))
    return reason


def split_valid(raw: DataFrame, rules_for, normalise: bool = True, nan_text: bool = True):
    """(valid normalised rows, quarantined raw rows with a ``reason``).

    ``rules_for`` receives a function mapping a column name to its
    normalised value and returns the ``(reason, ok)`` rules. The quarantine
    keeps every raw value unchanged.
    """
    names = raw.columns
    norm_cols = {c: F.col(f"_n_{c}") for c in names}
    staged = raw.select(*[F.col(c) for c in names],
                        *[e.alias(f"_n_{c}") for c, e in
                          zip(names, [_normalised_expr(raw, c, nan_text) if normalise else F.col(c)
                                      for c in names])])
    # Each output scans the input anew: that costs less than keeping a copy of the whole log.
    staged = staged.withColumn("reason", first_failure(rules_for(lambda c: norm_cols[c])))
    valid = staged.where(F.col("reason").isNull()).select(
        *[F.col(f"_n_{c}").alias(c) for c in names])
    quarantine = staged.where(F.col("reason").isNotNull()).select(*names, "reason")
    return valid, quarantine


def _normalised_expr(df: DataFrame, name: str, nan_text: bool = True) -> Column:
    """Trimmed text with empty (and, with ``nan_text``, 'nan') as null; NaN numbers as null."""
    field = df.schema[name]
    c = F.col(name)
    if isinstance(field.dataType, T.StringType):
        trimmed = F.btrim(c, F.lit(WHITESPACE))
        missing = (trimmed == "") | (F.lower(trimmed) == "nan") if nan_text else (trimmed == "")
        return F.when(missing,
                      F.lit(None).cast("string")).otherwise(trimmed)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c)
    return c


def write_outputs(valid: DataFrame, quarantine: DataFrame, out_dir: str,
                  partition_by: Sequence[str] = ()) -> tuple[str, str]:
    """Write valid rows (partitioned) and quarantine into a fresh run folder ``out_dir``."""
    clean_path = f"{out_dir}/clean"
    quarantine_path = f"{out_dir}/quarantine"
    writer = valid.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(clean_path)
    quarantine.write.parquet(quarantine_path)
    return clean_path, quarantine_path
