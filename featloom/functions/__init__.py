"""Column functions built from native Spark expressions (no Python UDFs)."""

from featloom.functions.columns import (
    GEOHASH_ALPHABET,
    PLACEHOLDER_BALANCE,
    PLACEHOLDER_DEVICE_CODE,
    PLACEHOLDER_MAC,
    brand,
    decimal_text,
    flag_equals,
    geo_prefix,
    geohash_decode,
    hour_bin,
    hour_of,
    major_version,
    split_list,
    word_tokens,
)

__all__ = [
    "GEOHASH_ALPHABET", "PLACEHOLDER_BALANCE", "PLACEHOLDER_DEVICE_CODE", "PLACEHOLDER_MAC",
    "brand", "decimal_text", "flag_equals", "geo_prefix", "geohash_decode", "hour_bin",
    "hour_of", "major_version", "split_list", "word_tokens",
]
