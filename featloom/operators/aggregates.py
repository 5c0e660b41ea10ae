"""Per-entity aggregations: counts, distinct counts, numeric profiles, cross-tabs and cells.

Each function emits one aggregation over a long (unpivoted) frame, so many
columns cost one shuffle instead of one per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.operators.reshape import to_long

# 2^13 registers: a relative standard error of 1.2%, so 5% is beyond four standard errors.
SKETCH_BITS = 13


def approx_distinct(value: Column) -> Column:
    """The estimated number of distinct non-null values of a group.

    A sketch holds few values one by one and only grows to 8 KB for many, so millions of small groups stay small.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS))


def attribute_nunique(df: DataFrame, entity: str, attrs: Sequence[str]) -> DataFrame:
    """Per (entity, attribute): ``n_nonnull`` rows and ``n_distinct`` non-null values.

    Both are 0 for an attribute that is always null for the entity.
    """
    exprs = {}
    for field in df.schema.fields:
        if field.name in attrs and field.dataType.typeName() in ("double", "float"):
            # Equal numbers compare equal: fold -0.0 onto 0.0 before taking the text.
            exprs[field.name] = F.when(F.col(field.name) == 0, F.lit(0.0)).otherwise(
                F.col(field.name))
    long = to_long(df, [entity], attrs, value_exprs=exprs)
    per_value = long.groupBy(entity, "attribute", "value").agg(F.count(F.lit(1)).alias("c"))
    return per_value.groupBy(entity, "attribute").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("c"))), F.lit(0)).alias("n_nonnull"),
        F.count("value").alias("n_distinct"))


def approx_attribute_nunique(df: DataFrame, entity: str, attrs: Sequence[str]) -> DataFrame:
    """Per (entity, attribute): ``n_distinct_approx``, the estimated number of distinct non-null values.

    An entity's sketches are made side by side, so Spark sorts the rows as they are and not once for each attribute.
    """
    wide = df.groupBy(entity).agg(*[approx_distinct(F.col(a).cast("string")).alias(a) for a in attrs])
    return to_long(wide, [entity], attrs, value_col="n_distinct_approx", cast=None)


def numeric_profile(long: DataFrame, keys: Sequence[str], x: str = "x") -> DataFrame:
    """count, distinct, extremes, sum, mean, sample std, median and corrected skew of ``x``.

    Statistics other than the counts are null when there is no value.
    """
    n = F.count(x)
    mean = F.avg(x)
    agg = long.groupBy(*keys).agg(
        n.alias("n"), F.count_distinct(x).alias("n_distinct"),
        F.max(x).alias("max"), F.min(x).alias("min"), F.sum(x).alias("sum"),
        mean.alias("mean"), F.stddev_samp(x).alias("std"), F.median(x).alias("median"),
        F.var_pop(x).alias("_m2"), F.skewness(x).alias("_g1"))
    skew = (F.when(F.col("n") < 3, F.lit(None).cast("double"))
            .when(F.col("max") == F.col("min"), F.lit(0.0))
            .otherwise(F.sqrt(F.col("n") * (F.col("n") - 1)) / (F.col("n") - 2) * F.col("_g1")))
    return agg.withColumn("skew", skew).drop("_m2", "_g1")


def cell_stats(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Counts of rows per distinct non-null value ("cells"), summarised per key.

    ``n_cells``, ``cell_mean``, ``cell_std`` (sample), ``cell_max``,
    ``cell_min``, ``cell_median`` and ``cell_range``; keys without a
    non-null value have no row.
    """
    cells = (long.where(F.col(value).isNotNull())
             .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cell")))
    return cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_cells"), F.avg("cell").alias("cell_mean"),
        F.stddev_samp("cell").alias("cell_std"), F.max("cell").alias("cell_max"),
        F.min("cell").alias("cell_min"), F.median("cell").alias("cell_median"),
        (F.max("cell") - F.min("cell")).alias("cell_range"))


def crosstab_long(df: DataFrame, entity: str, attrs: Sequence[str], counted: str) -> DataFrame:
    """Long form of a count pivot: ``(entity, attribute, value, n)``.

    n counts the entity's rows with that value and a non-null ``counted``
    column; values that never occur for the entity have no row (implicit 0).
    """
    long = to_long(df, [entity, counted], attrs)
    return (long.where(F.col("value").isNotNull())
            .groupBy(entity, "attribute", "value").agg(F.count(counted).alias("n")))
