"""Deterministic, class-balanced fold and hold-out assignment.

Rows are ordered by a seeded hash of their key within each class; the rank
within the class modulo k is the fold, so fold sizes within a class differ
by at most one and the assignment depends only on the seed and the keys,
never on row order or partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.operators.ranking import ranked


def _shuffle_key(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key).cast("string"))


def stratified_folds(df: DataFrame, key: str, label: str, k: int, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..k-1, balanced within each label value."""
    order = [F.col(label).asc_nulls_first(), _shuffle_key(key, seed).asc(), F.col(key).asc()]
    out = ranked(df, order, rank_col="_rank", within=[label])
    return out.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def holdout_split(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Adds ``holdout``: exactly ceil(fraction * n) rows, chosen by a seeded hash."""
    n = df.count()
    size = math.ceil(fraction * n - 1e-9)
    out = ranked(df, [_shuffle_key(key, seed).asc(), F.col(key).asc()], rank_col="_rank")
    return out.withColumn("holdout", F.col("_rank") <= F.lit(size)).drop("_rank")
