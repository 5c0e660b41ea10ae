"""Building blocks for the reference SQL that states what a job returns.

The SQL runs on DuckDB over views named like the input tables; tests
compare each job's DataFrame with it.
"""

from __future__ import annotations

from collections.abc import Sequence


def cast_list(attrs: Sequence[str], to: str = "VARCHAR") -> str:
    return ", ".join(f"CAST({a} AS {to}) AS {a}" for a in attrs)


def unpivot(table: str, ids: Sequence[str], attrs: Sequence[str], *, name: str = "attribute",
            value: str = "value", include_nulls: bool = False, to: str = "VARCHAR",
            source: str | None = None) -> str:
    """``(ids..., name, value)`` rows of ``attrs``; nulls dropped unless asked for."""
    inner = source or f"SELECT {', '.join(ids)}, {cast_list(attrs, to)} FROM {table}"
    nulls = " INCLUDE NULLS" if include_nulls else ""
    return (f"SELECT {', '.join(ids)}, {name}, {value} FROM ({inner}) "
            f"UNPIVOT{nulls} ({value} FOR {name} IN ({', '.join(attrs)}))")


def values_table(rows: Sequence[Sequence], names: Sequence[str]) -> str:
    """A literal table ``(VALUES ...) t(names)``."""
    def lit(v):
        return f"'{v}'" if isinstance(v, str) else str(v)
    body = ", ".join("(" + ", ".join(lit(v) for v in r) + ")" for r in rows)
    return f"(SELECT * FROM (VALUES {body}) t({', '.join(names)}))"


# Standard base-32 geohash alphabet (the same as the column function uses).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def geohash_table(codes_sql: str) -> str:
    """``(geo_code, latitude, longitude)`` for the distinct codes selected by ``codes_sql``."""
    idx = (f"list_transform(range(1, length(geo_code) + 1), "
           f"lambda k: instr('{GEOHASH_ALPHABET}', substr(geo_code, k, 1)) - 1)")

    def axis(first: int, bits: str, lo: float, span: float) -> str:
        value = (f"list_sum(list_transform(range({first}, b, 2), lambda k: "
                 f"((idx[k // 5 + 1] >> (4 - k % 5)) & 1) * pow(2, {bits} - 1 - k // 2)))")
        return f"{lo} + ({value} + 0.5) * {span} / pow(2, {bits})"

    return f"""(SELECT geo_code,
    CASE WHEN b > 0 AND list_min(idx) >= 0 THEN {axis(1, 'b // 2', -90.0, 180.0)} END AS latitude,
    CASE WHEN b > 0 AND list_min(idx) >= 0 THEN {axis(0, '(b + 1) // 2', -180.0, 360.0)} END
      AS longitude
  FROM (SELECT geo_code, {idx} AS idx, 5 * length(geo_code) AS b
        FROM (SELECT DISTINCT geo_code FROM ({codes_sql}) WHERE geo_code IS NOT NULL)))"""


def hour_sql(time: str = "time") -> str:
    h = f"TRY_CAST(split_part({time}, ':', 1) AS INTEGER)"
    return f"(CASE WHEN {h} BETWEEN 0 AND 23 THEN {h} END)"


def hour_bin_sql(hour: str) -> str:
    return (f"(CASE WHEN {hour} = 23 OR {hour} BETWEEN 0 AND 6 THEN 0 "
            f"WHEN {hour} BETWEEN 7 AND 11 THEN 1 WHEN {hour} BETWEEN 12 AND 13 THEN 3 "
            f"WHEN {hour} BETWEEN 14 AND 17 THEN 4 WHEN {hour} BETWEEN 18 AND 22 THEN 5 END)")


def flag_sql(col: str, value) -> str:
    lit = f"'{value}'" if isinstance(value, str) else repr(value)
    return f"CAST(coalesce({col} = {lit}, false) AS INTEGER)"
