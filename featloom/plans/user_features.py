"""Wide per-account feature tables for the fraud models.

Every block is built long by the per-account jobs of this package, kept as
``(uid, feature, value)``, and all blocks of a table are pivoted once with
an explicit column list, so the training and scoring rosters always get the
same columns and a table of hundreds of features costs one shuffle on the
account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featloom.operators.wide import (block_names, columns_block, fill_features, long_block,
                                     pivot_blocks)
from featloom.plans import account_profiles as profiles
from featloom.plans import graph_features as graph
from featloom.plans import presets
from featloom.plans import top_values as tops
from featloom.session import checkpoint_dir
from featloom.sources.tables import OPERATION, RISK_TAGS, TRANSACTION, TRANSACTION_LOG, read_table

LOGS = [OPERATION, TRANSACTION]
# Blocks of the behaviour and graph tables, by the word after the log in a feature's name.
BEHAVIOUR_BLOCKS = {"cells": "category", "topk": "topk", "pop": "popularity"}
GRAPH_BLOCKS = {"deg": "degree", "fan": "fanout", "pair": "sharing"}
NUMERIC_STATS = ["n", "n_distinct", "max", "min", "sum", "mean", "std", "median", "skew"]


def _per_log(long: DataFrame, name_parts, stats, names_for, prefix: str):
    """(long block over both logs, its feature names); the log leads every name."""
    lead = F.concat(F.col("log"), F.lit(f"_{prefix}")) if prefix else F.col("log")
    block = long_block(long.withColumn("_lead", lead), "uid", ["_lead", *name_parts], stats)
    names = [n for log in LOGS
             for n in block_names(names_for(log), stats,
                                  f"{log}_{prefix}_" if prefix else f"{log}_")]
    return block, names


def _nunique(spark, data_dir):
    return _per_log(profiles.user_attribute_nunique(spark, data_dir), ["attribute"],
                    ["n_nonnull", "n_distinct"], profiles._profiled_columns, "")


def _numeric(spark, data_dir):
    return _per_log(profiles.user_numeric_profile(spark, data_dir), ["column"], NUMERIC_STATS,
                    lambda log: presets.NUMERIC_COLUMNS[log], "num")


def _table(blocks: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    names = [n for _, ns in blocks for n in ns]
    return pivot_blocks([b for b, _ in blocks], "uid", names)


def baseline_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline table: non-null and distinct counts per column, outcome counts, day and hour
    statistics and payment cross-tabs, one row per account of either log."""
    crosstab = profiles.user_value_crosstab(spark, data_dir)
    tx = read_table(spark, data_dir, TRANSACTION_LOG, presets.CROSSTAB_ATTRS)
    # The cross-tab categories are short code lists (channels, types, market types).
    categories = sorted({(a, r[a]) for a in presets.CROSSTAB_ATTRS
                         for r in tx.select(a).where(F.col(a).isNotNull()).distinct().collect()})
    # An account with some value of an attribute has explicit zeros for the others.
    seen = crosstab.select("uid", "attribute").distinct()
    all_values = tx.sparkSession.createDataFrame(categories, "attribute string, value string")
    filled = (seen.join(all_values, "attribute")
              .join(crosstab, ["uid", "attribute", "value"], "left")
              .withColumn("n", F.coalesce("n", F.lit(0))))
    cross = (long_block(filled, "uid", ["attribute", "value"], ["n"], "transaction_"),
             [f"transaction_{a}_{v}_n" for a, v in categories])
    outcomes = profiles.user_outcome_counts(spark, data_dir)
    outcome_block = (columns_block(outcomes, "uid", "operation_"),
                     ["operation_fail_cnt", "operation_success_cnt"])
    return _table([_nunique(spark, data_dir), _numeric(spark, data_dir), outcome_block, cross])


def behaviour_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(log, attribute, value, place)``: the categories and shared top values that get a count each.

    Values are numbered per attribute, as they may have characters that don't suit column names.
    """
    others = spark.createDataFrame([(log, a, presets.OTHER_BUCKET) for log, a, _ in presets.SHARED_TOP_PRESETS],
                                   "log string, attribute string, value string")
    values = (profiles.category_values(spark, data_dir).select("log", "attribute", "value").distinct()
              .unionByName(tops.shared_top_values(spark, data_dir).select("log", "attribute", "value"))
              .unionByName(others))
    place = F.row_number().over(Window.partitionBy("log", "attribute").orderBy("value"))
    return values.withColumn("place", place)


def behaviour_user_features(spark: SparkSession, data_dir: str, vocabulary: DataFrame | None = None) -> DataFrame:
    """Behaviour table: counts per category and shared top-k bucket and their statistics, popularity
    statistics, geographic extent and movement, and the activity contrast of the two logs.

    The counts are ``<log>_count_<attribute>_<place>_n``, with places from ``vocabulary``. A saved
    vocabulary gives other data the same columns; by default it is made from this data.
    """
    if vocabulary is None:
        checkpoint_dir(spark)
        vocabulary = behaviour_vocabulary(spark, data_dir).checkpoint()
    cells = _per_log(profiles.user_category_cell_stats(spark, data_dir), ["attribute"],
                     ["n_cells", "cell_mean", "cell_std", "cell_max", "cell_min", "cell_median",
                      "cell_range"], lambda log: presets.CELL_ATTRS[log], "cells")
    bucket_stats = ["other_ratio", "topk_ratio", "cell_mean", "cell_max", "cell_min",
                    "cell_range"]
    top_attrs = F.array(*[F.lit(f"{log} {a}") for log, a, _ in presets.SHARED_TOP_PRESETS])
    top = vocabulary.where(F.array_contains(top_attrs, F.concat_ws(" ", "log", "attribute"))
                           & (F.col("value") != presets.OTHER_BUCKET)).select("log", "attribute", "value")
    per_bucket = tops.topk_other_buckets(spark, data_dir, top)
    per_account = (per_bucket
                   .where(F.col("bucket") == presets.OTHER_BUCKET)
                   .select("log", "uid", "attribute", *bucket_stats))
    buckets = _per_log(per_account, ["attribute"], bucket_stats,
                       lambda log: [a for lg, a, _ in presets.SHARED_TOP_PRESETS if lg == log],
                       "topk")
    pop = _per_log(graph.user_popularity_stats(spark, data_dir), ["attribute"],
                   ["pop_mode", "pop_max", "pop_mean", "pop_std", "pop_median"],
                   lambda log: presets.POPULARITY_STATS_ATTRS[log], "pop")
    categories = (profiles.category_values(spark, data_dir).groupBy("log", "uid", "attribute", "value")
                  .agg(F.count(F.lit(1)).alias("n")))
    counted = (categories.unionByName(per_bucket.select("log", "uid", "attribute", F.col("bucket").alias("value"), "n"))
               .join(vocabulary, ["log", "attribute", "value"]))
    entries = vocabulary.select("log", "attribute", "place").orderBy("log", "attribute", "place").collect()
    counts = _per_log(counted, ["attribute", "place"], ["n"],
                      lambda log: [f"{e['attribute']}_{e['place']}" for e in entries if e["log"] == log], "count")
    blocks = [cells, buckets, pop, counts]
    for job in (profiles.user_geo_extent, profiles.user_daily_movement):
        long = job(spark, data_dir)
        stats = [c for c in long.columns if c not in ("log", "uid")]
        block = long_block(long, "uid", ["log"], stats)
        blocks.append((block, [f"{log}_{s}" for log in LOGS for s in stats]))
    contrast = profiles.user_activity_contrast(spark, data_dir)
    blocks.append((columns_block(contrast, "uid"), ["op_cnt", "trans_cnt", "cnt_diff",
                                                    "cnt_ratio"]))
    # An account with some category of an attribute has explicit zeros for the others.
    zeros = {f"{e['log']}_count_{e['attribute']}_{e['place']}_n": f"{e['log']}_cells_{e['attribute']}_n_cells"
             for e in entries if e["attribute"] in presets.CELL_ATTRS[e["log"]]}
    table = _table(blocks)
    return table.select(*[F.coalesce(c, F.when(F.col(zeros[c]).isNotNull(), 0.0)).alias(c) if c in zeros else c
                          for c in table.columns])


def behaviour_block(feature: str) -> str:
    """The block of the behaviour table that a feature belongs to."""
    log, _, rest = feature.partition("_")
    kind, _, name = rest.partition("_")
    if kind == "count":
        return "category" if name.rsplit("_", 2)[0] in presets.CELL_ATTRS[log] else "topk"
    if kind in BEHAVIOUR_BLOCKS:
        return BEHAVIOUR_BLOCKS[kind]
    if log not in LOGS:
        return "activity"
    return "movement" if "_move_" in rest else "geo"


def graph_block(feature: str) -> str:
    """The block of the graph table that a feature belongs to."""
    return GRAPH_BLOCKS.get(feature.split("_")[1], "count")


def _roster_filled(spark, data_dir, table: DataFrame, fill: float) -> DataFrame:
    roster = read_table(spark, data_dir, RISK_TAGS).select("uid")
    return fill_features(roster.join(table, "uid", "left"), "uid", fill)


def _pair_names(log: str) -> list[str]:
    return [f"{a}_{b}" for a, b in presets.graph_pairs(log)]


def _count_names(log: str) -> list[str]:
    return [f"{v}_{t}" for v, ts in graph._neighbour_targets(log).items() for t in ts]


def _stat_names(log: str) -> list[str]:
    return [f"{v}_{c}" for v in presets.NEIGHBOUR_STAT_VIAS[log]
            for c in presets.NEIGHBOUR_STAT_COLUMNS[log]]


def graph_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph table per account of the risk roster: value degrees, fan-out and pair sharing
    over attribute pairs, with non-null and distinct counts; -1 where an account is absent."""
    degree = _per_log(graph.user_value_degree_stats(spark, data_dir), ["attribute"],
                      ["sum_events", "sum_users", "max_users", "mean_users"],
                      lambda log: presets.GRAPH_ATTRS[log], "deg")
    fan_long, share_long = graph.pair_features(spark, data_dir)
    fan = _per_log(fan_long, ["a", "b"], ["fan_sum", "fan_max", "fan_mean"], _pair_names, "fan")
    share = _per_log(share_long, ["a", "b"], ["pair_user_sum"], _pair_names, "pair")
    table = _table([_nunique(spark, data_dir), degree, fan, share])
    return _roster_filled(spark, data_dir, table, -1.0)


def neighbourhood_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood table per account of the risk roster: counts and statistics of rows
    reached through shared IPs, MACs, merchants and places, shared-device ratios and
    numeric profiles; -1 where an account is absent."""
    counts = _per_log(graph.neighbour_counts(spark, data_dir), ["via", "target"],
                      ["sum_cnt", "sum_nunique"], _count_names, "nb")
    stats = _per_log(graph.neighbour_stats(spark, data_dir), ["via", "column"],
                     ["sum_cnt", "sum_nunique", "avg_max", "avg_min", "avg_sum", "avg_mean",
                      "avg_std"], _stat_names, "nbs")
    shared = _per_log(graph.shared_device_users(spark, data_dir), ["attribute"],
                      ["sum2", "max2", "cl2_per"], lambda log: presets.SHARED_DEVICE_ATTRS[log],
                      "dev")
    table = _table([_nunique(spark, data_dir), counts, stats, shared, _numeric(spark, data_dir)])
    return _roster_filled(spark, data_dir, table, -1.0)
