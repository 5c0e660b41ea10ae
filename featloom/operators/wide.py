"""Long-to-wide feature tables: blocks stay long, one final pivot with an explicit column list.

Each feature block is ``(key, feature, value)``; blocks are unioned and
pivoted once, so a table of hundreds of features costs one shuffle on the
key and no joins between blocks. The explicit name list gives training and
scoring rows the same columns whatever the data holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featloom.operators.reshape import sql_text


def long_block(long: DataFrame, key: str, name_parts: Sequence[str], stats: Sequence[str],
               prefix: str = "") -> DataFrame:
    """``(key, feature, value)`` with feature ``<prefix><name parts joined by _>_<stat>``."""
    name = "concat_ws('_', " + ", ".join(f"CAST(`{c}` AS STRING)" for c in name_parts) + ")"
    entries = ", ".join(
        f"named_struct('feature', concat({sql_text(prefix)}, {name}, {sql_text('_' + s)}), "
        f"'value', CAST(`{s}` AS DOUBLE))" for s in stats)
    return long.select(key, F.expr(f"inline(array({entries}))"))


def block_names(names: Sequence[str], stats: Sequence[str], prefix: str = "") -> list[str]:
    return [f"{prefix}{n}_{s}" for n in names for s in stats]


def columns_block(df: DataFrame, key: str, prefix: str = "") -> DataFrame:
    """A block from an already wide frame: every non-key column becomes a feature."""
    cols = [c for c in df.columns if c != key]
    entries = ", ".join(f"named_struct('feature', {sql_text(prefix + c)}, "
                        f"'value', CAST(`{c}` AS DOUBLE))" for c in cols)
    return df.select(key, F.expr(f"inline(array({entries}))"))


def pivot_blocks(blocks: Sequence[DataFrame], key: str, names: Sequence[str]) -> DataFrame:
    """One row per key and one column per name, from the union of long blocks."""
    long = blocks[0]
    for b in blocks[1:]:
        long = long.unionByName(b)
    return long.groupBy(key).pivot("feature", list(names)).agg(F.first("value", ignorenulls=True))


def fill_features(df: DataFrame, key: str, value: float) -> DataFrame:
    """Fill every feature column (all but the key) with ``value`` where null."""
    return df.selectExpr(f"`{key}`", *[f"coalesce(`{c}`, CAST({value!r} AS DOUBLE)) AS `{c}`"
                                       for c in df.columns if c != key])

