"""Per-row column functions.

All of them compose built-in Spark expressions, so they stay inside
whole-stage code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base-32 geohash alphabet; a character's position is its 5-bit value.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Placeholder values that stand for "unknown" in the logs but look like real ids.
PLACEHOLDER_MAC = "5f2d9c07a1e4b863"
PLACEHOLDER_DEVICE_CODE = "0c71be94d25a3f10"
PLACEHOLDER_BALANCE = 100.0

# A token is a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(time: Column | str) -> Column:
    """Integer before the first ':' of a time text; null unless it is 0-23."""
    hour = F.substring_index(_col(time), ":", 1).try_cast("int")
    return F.when(hour.between(0, 23), hour)


def hour_bin(hour: Column | str) -> Column:
    """Part of day: 0 for 23 and 0-6, 1 for 7-11, 3 for 12-13, 4 for 14-17, 5 for 18-22.

    There is no bin 2; a null hour gives null.
    """
    h = _col(hour)
    return (
        F.when((h == 23) | h.between(0, 6), F.lit(0))
        .when(h.between(7, 11), F.lit(1))
        .when(h.between(12, 13), F.lit(3))
        .when(h.between(14, 17), F.lit(4))
        .when(h.between(18, 22), F.lit(5))
    )


def geo_prefix(code: Column | str) -> Column:
    """First two characters of a geohash."""
    return F.substring(_col(code), 1, 2)


def geohash_decode(code: Column | str) -> Column:
    """Centre of a geohash cell as ``struct<latitude double, longitude double>``.

    Each character carries 5 bits, most significant first; bits alternate
    between longitude and latitude, starting with longitude. An axis with m
    bits forming integer v over [lo, hi] has its centre at
    ``lo + (v + 0.5) * (hi - lo) / 2^m``. Null, empty or codes with a
    character outside the (lower-case) alphabet give null.
    """
    c = _col(code)
    n = F.length(c)
    digits = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.instr(F.lit(GEOHASH_ALPHABET), F.substring(c, i, F.lit(1))) - 1,
    )
    bits = F.flatten(F.transform(
        digits,
        lambda d: F.array(*[F.shiftright(d, shift).bitwiseAND(F.lit(1)).cast("long")
                            for shift in (4, 3, 2, 1, 0)]),
    ))

    def to_integer(axis_bits: Column) -> Column:
        return F.aggregate(axis_bits, F.lit(0).cast("long"), lambda acc, b: acc * 2 + b)

    lon_value = to_integer(F.filter(bits, lambda b, i: i % 2 == 0))
    lat_value = to_integer(F.filter(bits, lambda b, i: i % 2 == 1))
    total_bits = n * 5
    lon_bits = F.floor((total_bits + 1) / 2)
    lat_bits = F.floor(total_bits / 2)
    longitude = F.lit(-180.0) + (lon_value + 0.5) * 360.0 / F.pow(F.lit(2.0), lon_bits)
    latitude = F.lit(-90.0) + (lat_value + 0.5) * 180.0 / F.pow(F.lit(2.0), lat_bits)
    valid = (n > 0) & F.forall(digits, lambda d: d >= 0)
    return F.when(valid, F.struct(latitude.alias("latitude"), longitude.alias("longitude")))


def brand(device2: Column | str) -> Column:
    """Device model text before the first space (all of it without a space)."""
    return F.substring_index(_col(device2), " ", 1)


def major_version(version: Column | str) -> Column:
    """App version text before the first '.', or '-1' when the version is null."""
    return F.coalesce(F.substring_index(_col(version), ".", 1), F.lit("-1"))


def flag_equals(c: Column | str, value) -> Column:
    """1 when the column equals ``value``, else 0; null gives 0."""
    return _col(c).eqNullSafe(F.lit(value)).cast("int")


def decimal_text(c: Column | str) -> Column:
    """Text of a number in its shortest plain decimal form ('141.6', '12.0', '10000000.0').

    Numbers of ordinary size are printed without an exponent; very small or
    very large magnitudes keep the exponent form.
    """
    x = _col(c)
    plain = F.regexp_replace(x.try_cast("decimal(38,10)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    ordinary = (F.abs(x) >= 1e-3) & (F.abs(x) < 1e16)
    return F.when(x == 0, F.lit("0.0")).when(ordinary, plain).otherwise(x.cast("string"))


def split_list(packed: Column | str, sep: str, keep_empty: bool = False) -> Column:
    """A packed list as an array; empty elements are dropped unless ``keep_empty``."""
    parts = F.split(_col(packed), sep, -1)
    return parts if keep_empty else F.filter(parts, lambda x: x != "")


def word_tokens(text: Column | str) -> Column:
    """Lower-cased tokens: maximal runs of two or more word characters."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)
