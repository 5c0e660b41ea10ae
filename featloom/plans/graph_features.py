"""Shared-attribute graph jobs over the operation and transaction logs.

Every job computes per log and split (train and test accounts are linked
only within their own split) and returns one long table with a ``log``
column, ``operation`` or ``transaction``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featloom.operators import graph
from featloom.operators.aggregates import approx_distinct
from featloom.operators.reshape import to_long
from featloom.plans import presets
from featloom.plans.sqltext import unpivot, values_table
from featloom.session import checkpoint_dir
from featloom.sources.tables import (OPERATION, OPERATION_COLUMNS, OPERATION_LOG, TRANSACTION,
                                     TRANSACTION_COLUMNS, TRANSACTION_LOG, read_table)

LOG_TABLES = {OPERATION: OPERATION_LOG, TRANSACTION: TRANSACTION_LOG}
LOG_COLUMNS = {OPERATION: OPERATION_COLUMNS, TRANSACTION: TRANSACTION_COLUMNS}


def _per_log(spark: SparkSession, data_dir: str, build, columns_for) -> DataFrame:
    parts = []
    for log, table in LOG_TABLES.items():
        cols = columns_for(log)
        df = read_table(spark, data_dir, table, cols)
        parts.append(build(log, df).select(F.lit(log).alias("log"), "*"))
    return parts[0].unionByName(parts[1])


def _both_logs_sql(per_log) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({per_log(log, LOG_TABLES[log])})"
                                for log in LOG_TABLES)


# --- value popularity -------------------------------------------------------------------

def value_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts per device, account and network value, per log and split."""
    return _per_log(
        spark, data_dir,
        lambda log, df: graph.value_popularity(df, "uid", presets.POPULARITY_ATTRS[log]),
        lambda log: ["split", "uid", *presets.POPULARITY_ATTRS[log]])


VALUE_POPULARITY_SQL = _both_logs_sql(lambda log, table: f"""
SELECT '{log}' AS log, split, attribute, value, count(DISTINCT uid) AS n_users
FROM ({unpivot(table, ['split', 'uid'], presets.POPULARITY_ATTRS[log])})
GROUP BY split, attribute, value""")


def approx_value_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct accounts per value (HyperLogLog), for very large logs.

    The set of values is exact; only the per-value account count is estimated.
    """
    def build(log, df):
        long = to_long(df, ["split", "uid"], presets.POPULARITY_ATTRS[log])
        return (long.where(F.col("value").isNotNull())
                .groupBy("split", "attribute", "value")
                .agg(approx_distinct(F.col("uid")).alias("n_users_approx")))
    return _per_log(spark, data_dir, build,
                    lambda log: ["split", "uid", *presets.POPULARITY_ATTRS[log]])


def user_popularity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and attribute: mode, max, mean, std and median of its values' popularity."""
    return _per_log(
        spark, data_dir,
        lambda log, df: graph.popularity_stats(df, "uid", presets.POPULARITY_STATS_ATTRS[log]),
        lambda log: ["split", "uid", *presets.POPULARITY_STATS_ATTRS[log]])


USER_POPULARITY_STATS_SQL = _both_logs_sql(lambda log, table: f"""
WITH long AS ({unpivot(table, ['split', 'uid'], presets.POPULARITY_STATS_ATTRS[log])}),
pop AS (SELECT split, attribute, value, count(DISTINCT uid) AS p FROM long GROUP BY ALL),
r AS (SELECT l.uid, l.attribute, pop.p FROM long l JOIN pop USING (split, attribute, value)),
mc AS (SELECT uid, attribute, p, count(*) AS c FROM r GROUP BY ALL),
md AS (SELECT uid, attribute, first(p ORDER BY c DESC, p ASC) AS pop_mode FROM mc GROUP BY ALL)
SELECT '{log}' AS log, r.uid, r.attribute, md.pop_mode, max(r.p) AS pop_max,
       avg(r.p) AS pop_mean, stddev_samp(r.p) AS pop_std,
       quantile_cont(r.p, 0.5) AS pop_median
FROM r JOIN md USING (uid, attribute)
GROUP BY r.uid, r.attribute, md.pop_mode""")


# --- value degrees -----------------------------------------------------------------------

def value_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct accounts per graph attribute value, per log and split."""
    def build(log, df):
        edges = graph.attribute_edges(df, "uid", presets.GRAPH_ATTRS[log])
        return graph.value_degrees(edges)
    return _per_log(spark, data_dir, build,
                    lambda log: ["split", "uid", *presets.GRAPH_ATTRS[log]])


VALUE_DEGREE_SQL = _both_logs_sql(lambda log, table: f"""
SELECT '{log}' AS log, split, attribute, value, count(*) AS n_events,
       count(DISTINCT uid) AS n_users
FROM ({unpivot(table, ['split', 'uid'], presets.GRAPH_ATTRS[log])})
GROUP BY split, attribute, value""")


def user_value_degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and graph attribute: sums and summaries of its values' degrees."""
    return _per_log(
        spark, data_dir,
        lambda log, df: graph.entity_degree_stats(df, "uid", presets.GRAPH_ATTRS[log]),
        lambda log: ["split", "uid", *presets.GRAPH_ATTRS[log]])


USER_VALUE_DEGREE_STATS_SQL = _both_logs_sql(lambda log, table: f"""
WITH long AS ({unpivot(table, ['split', 'uid'], presets.GRAPH_ATTRS[log], include_nulls=True)}),
deg AS (SELECT split, attribute, value, count(*) AS n_events, count(DISTINCT uid) AS n_users
        FROM long WHERE value IS NOT NULL GROUP BY ALL),
ev AS (SELECT DISTINCT split, uid, attribute, value FROM long)
SELECT '{log}' AS log, ev.split, ev.uid, ev.attribute,
       coalesce(sum(deg.n_events), 0) AS sum_events, coalesce(sum(deg.n_users), 0) AS sum_users,
       max(deg.n_users) AS max_users, avg(deg.n_users) AS mean_users
FROM ev LEFT JOIN deg USING (split, attribute, value)
GROUP BY ev.split, ev.uid, ev.attribute""")


# --- attribute pairs ---------------------------------------------------------------------

def user_attribute_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and ordered attribute pair (a, b): fan-out of its a values into b values."""
    return _per_log(
        spark, data_dir,
        lambda log, df: graph.attribute_fanout(df, "uid", presets.graph_pairs(log)),
        lambda log: ["split", "uid", *presets.GRAPH_ATTRS[log]])


def pair_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fan-out and pair sharing together, both read from one expansion of each log."""
    checkpoint_dir(spark)
    fans, shares = [], []
    for log, table in LOG_TABLES.items():
        df = read_table(spark, data_dir, table, ["split", "uid", *presets.GRAPH_ATTRS[log]])
        pairs = presets.graph_pairs(log)
        combos = graph.pair_combos(df, "uid", pairs)
        # Both results read the few shared pairs, which took the largest shuffle to find, so these are stored.
        combos = replace(combos, shared=combos.shared.checkpoint())
        fans.append(graph.attribute_fanout(df, "uid", pairs, combos=combos)
                    .select(F.lit(log).alias("log"), "*"))
        shares.append(graph.pair_sharing(df, "uid", pairs, combos=combos)
                      .select(F.lit(log).alias("log"), "*"))
    return fans[0].unionByName(fans[1]), shares[0].unionByName(shares[1])


def _pair_rows_sql(log: str, table: str) -> str:
    attrs = presets.GRAPH_ATTRS[log]
    base = (f"SELECT row_number() OVER () AS rid, split, uid, "
            f"{', '.join(f'CAST({a} AS VARCHAR) AS {a}' for a in attrs)} FROM {table}")
    long = unpivot("", ["rid", "split", "uid"], attrs, include_nulls=True, source=base)
    pairs = values_table(presets.graph_pairs(log), ["a", "b"])
    return f"""long AS ({long}),
pairs AS {pairs},
pr AS (SELECT l1.split, l1.uid, p.a, p.b, l1.value AS va, l2.value AS vb
       FROM long l1 JOIN pairs p ON l1.attribute = p.a
       JOIN long l2 ON l2.rid = l1.rid AND l2.attribute = p.b)"""


USER_ATTRIBUTE_FANOUT_SQL = _both_logs_sql(lambda log, table: f"""
WITH {_pair_rows_sql(log, table)},
fan AS (SELECT split, a, va, b, count(DISTINCT vb) AS fanout FROM pr
        WHERE va IS NOT NULL GROUP BY ALL),
ua AS (SELECT DISTINCT split, uid, a, b, va FROM pr)
SELECT '{log}' AS log, ua.split, ua.uid, ua.a, ua.b, coalesce(sum(fan.fanout), 0) AS fan_sum,
       max(fan.fanout) AS fan_max, avg(fan.fanout) AS fan_mean
FROM ua LEFT JOIN fan USING (split, a, va, b)
GROUP BY ua.split, ua.uid, ua.a, ua.b""")


def user_pair_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and attribute pair: accounts sharing each of its exact value pairs, summed."""
    return _per_log(
        spark, data_dir,
        lambda log, df: graph.pair_sharing(df, "uid", presets.graph_pairs(log)),
        lambda log: ["split", "uid", *presets.GRAPH_ATTRS[log]])


USER_PAIR_SHARING_SQL = _both_logs_sql(lambda log, table: f"""
WITH {_pair_rows_sql(log, table)},
d AS (SELECT DISTINCT split, uid, a, b, va, vb FROM pr),
sh AS (SELECT split, a, b, va, vb, count(*) AS share FROM d
       WHERE va IS NOT NULL AND vb IS NOT NULL GROUP BY ALL)
SELECT '{log}' AS log, d.split, d.uid, d.a, d.b, coalesce(sum(sh.share), 0) AS pair_user_sum
FROM d LEFT JOIN sh USING (split, a, b, va, vb)
GROUP BY d.split, d.uid, d.a, d.b""")


# --- shared devices ----------------------------------------------------------------------

def shared_device_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and device attribute: other accounts sharing its values, and their ratio."""
    df = _per_log(
        spark, data_dir,
        lambda log, df: graph.shared_device_users(df, "uid", presets.SHARED_DEVICE_ATTRS[log]),
        lambda log: ["split", "uid", *presets.SHARED_DEVICE_ATTRS[log]])
    return df.select("log", "split", "attribute", "uid", "sum2", "max2", "cl2_per")


SHARED_DEVICE_USERS_SQL = _both_logs_sql(lambda log, table: f"""
WITH long AS (SELECT DISTINCT * FROM ({unpivot(table, ['split', 'uid'],
                                              presets.SHARED_DEVICE_ATTRS[log])})),
deg AS (SELECT split, attribute, value, count(*) AS d FROM long GROUP BY ALL),
per AS (SELECT l.split, l.attribute, l.uid, sum(deg.d - 1) AS sum2, max(deg.d) - 1 AS max2
        FROM long l JOIN deg USING (split, attribute, value) GROUP BY ALL),
med AS (SELECT split, attribute, quantile_cont(sum2, 0.5) AS m FROM per GROUP BY ALL)
SELECT '{log}' AS log, per.split, per.attribute, per.uid, per.sum2, per.max2,
       CASE WHEN per.sum2 + med.m = 0 THEN NULL ELSE per.max2 / (per.sum2 + med.m) END AS cl2_per
FROM per JOIN med USING (split, attribute)""")


def top_shared_device_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k accounts sharing devices with the most other accounts, per log, split and attribute.

    The rank filter is planned as a window group limit, so each map task
    keeps only its own top k per group before the shuffle.
    """
    shared = shared_device_users(spark, data_dir)
    w = Window.partitionBy("log", "split", "attribute").orderBy(
        F.col("sum2").desc(), F.col("max2").desc(), F.col("uid").asc())
    return (shared.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("log", "split", "attribute", F.col("rank").cast("int"), "uid", "sum2", "max2"))


TOP_SHARED_DEVICE_USERS_SQL = f"""
SELECT log, split, attribute, rank, uid, sum2, max2 FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY log, split, attribute
                                    ORDER BY sum2 DESC, max2 DESC, uid ASC) AS INTEGER) AS rank
  FROM ({SHARED_DEVICE_USERS_SQL})) WHERE rank <= 20"""


# --- neighbourhoods ----------------------------------------------------------------------

def _neighbour_targets(log: str) -> dict[str, list[str]]:
    excluded = presets.NEIGHBOUR_EXCLUDED[log]
    cols = [c for c in LOG_COLUMNS[log] if c not in excluded]
    return {via: [c for c in cols if c != via] for via in presets.NEIGHBOUR_VIAS[log]}


def neighbour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, via column and target column: summed counts among rows sharing the via value."""
    def build(log, df):
        return graph.neighbour_counts(df, "uid", presets.NEIGHBOUR_VIAS[log],
                                      _neighbour_targets(log))
    return _per_log(spark, data_dir, build,
                    lambda log: [c for c in LOG_COLUMNS[log]
                                 if c not in presets.NEIGHBOUR_EXCLUDED[log] or c == "split"])


def _neighbour_counts_sql(log: str, table: str) -> str:
    targets = _neighbour_targets(log)
    cols = sorted({t for ts in targets.values() for t in ts})
    vias = presets.NEIGHBOUR_VIAS[log]
    base = (f"SELECT row_number() OVER () AS rid, split, uid AS owner, "
            f"{', '.join(f'CAST({c} AS VARCHAR) AS {c}' for c in cols)} FROM {table}")
    grid = values_table([(v, t) for v in vias for t in targets[v]], ["via", "target"])
    return f"""
WITH base AS ({base}),
v AS ({unpivot('', ['rid', 'split', 'owner'], vias, name='via', value='v',
               source=f"SELECT rid, split, owner, {', '.join(vias)} FROM base")}),
t AS ({unpivot('', ['rid'], cols, name='target', value='tval', include_nulls=True,
               source=f"SELECT rid, {', '.join(cols)} FROM base")}),
g AS {grid},
s AS (SELECT v.split, v.via, v.v, t.target, count(t.tval) AS cnt, count(DISTINCT t.tval) AS nun
      FROM v JOIN t ON v.rid = t.rid JOIN g ON g.via = v.via AND g.target = t.target
      GROUP BY ALL),
per AS (SELECT v.split, v.owner, v.via, s.target, sum(s.cnt) AS sc, sum(s.nun) AS sn
        FROM v JOIN s USING (split, via, v) GROUP BY ALL),
u AS (SELECT DISTINCT split, owner FROM base)
SELECT '{log}' AS log, u.split, u.owner AS uid, g.via, g.target,
       coalesce(per.sc, 0) AS sum_cnt, coalesce(per.sn, 0) AS sum_nunique
FROM u CROSS JOIN g
LEFT JOIN per ON per.split = u.split AND per.owner = u.owner AND per.via = g.via
             AND per.target = g.target"""


NEIGHBOUR_COUNTS_SQL = _both_logs_sql(_neighbour_counts_sql)


def neighbour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, via column and numeric column: statistics among rows sharing the via value."""
    def build(log, df):
        return graph.neighbour_stats(df, "uid", presets.NEIGHBOUR_STAT_VIAS[log],
                                     presets.NEIGHBOUR_STAT_COLUMNS[log])
    return _per_log(spark, data_dir, build,
                    lambda log: ["split", "uid", *presets.NEIGHBOUR_STAT_VIAS[log],
                                 *presets.NEIGHBOUR_STAT_COLUMNS[log]])


def _neighbour_stats_sql(log: str, table: str) -> str:
    vias = presets.NEIGHBOUR_STAT_VIAS[log]
    cols = presets.NEIGHBOUR_STAT_COLUMNS[log]
    base = (f"SELECT row_number() OVER () AS rid, split, uid, "
            f"{', '.join(vias)}, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in cols)} "
            f"FROM {table}")
    grid = values_table([(v, c) for v in vias for c in cols], ["via", "col"])
    return f"""
WITH base AS ({base}),
v AS ({unpivot('', ['rid', 'split', 'uid'], vias, name='via', value='v',
               source=f"SELECT rid, split, uid, {', '.join(vias)} FROM base")}),
x AS ({unpivot('', ['rid'], cols, name='col', value='x', include_nulls=True,
               source=f"SELECT rid, {', '.join(cols)} FROM base")}),
s AS (SELECT v.split, v.via, v.v, x.col, count(x.x) AS cnt, count(DISTINCT x.x) AS nun,
             max(x.x) AS mx, min(x.x) AS mn, sum(x.x) AS sm, avg(x.x) AS mean,
             stddev_samp(x.x) AS sd
      FROM v JOIN x ON v.rid = x.rid GROUP BY ALL),
per AS (SELECT v.split, v.uid, v.via, s.col, sum(s.cnt) AS sc, sum(s.nun) AS sn,
               avg(s.mx) AS amx, avg(s.mn) AS amn, avg(s.sm) AS asm, avg(s.mean) AS amean,
               avg(s.sd) AS asd
        FROM v JOIN s USING (split, via, v) GROUP BY ALL),
u AS (SELECT DISTINCT split, uid FROM base),
g AS {grid}
SELECT '{log}' AS log, u.split, u.uid, g.via, g.col AS "column",
       coalesce(per.sc, 0) AS sum_cnt, coalesce(per.sn, 0) AS sum_nunique,
       per.amx AS avg_max, per.amn AS avg_min, per.asm AS avg_sum, per.amean AS avg_mean,
       per.asd AS avg_std
FROM u CROSS JOIN g
LEFT JOIN per ON per.split = u.split AND per.uid = u.uid AND per.via = g.via AND per.col = g.col"""


NEIGHBOUR_STATS_SQL = _both_logs_sql(_neighbour_stats_sql)
