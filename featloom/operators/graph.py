"""Shared-attribute graph features.

Entities (accounts) are linked through the attribute values they share:
devices, MACs, IPs, merchants. Everything here follows one plan shape, long
first and wide last: unpivot attributes once into edges
``(group..., entity, attribute, value, n)``, aggregate per value, join the
per-value statistics back to the edges once, aggregate per entity. No entity
is ever joined to another entity, so no pair of accounts is materialised.

Hot values (a placeholder MAC shared by a large share of accounts) only
ever meet per-value statistics of one row, through a shuffle join that
adaptive execution splits when a partition is skewed; every aggregation has
a partial (map-side) stage, so a hot key never gathers raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featloom.operators.reshape import join_per_value, literal_array, to_long

# Rows that one task expands into value pairs, so that its memory doesn't grow with the log.
EXPANDED_ROWS = 50_000
# Words of 64 bits that mark the value pairs which several entities may have, so that they fit every task.
MARK_WORDS = 1 << 20


def attribute_edges(df: DataFrame, entity: str, attrs: Sequence[str],
                    group: Sequence[str] = ("split",), keep_null: bool = False) -> DataFrame:
    """Distinct ``(group..., entity, attribute, value)`` with row multiplicity ``n``.

    With ``keep_null`` an entity also gets one row with a null value for each
    attribute where it has a null, so that every entity of the log is present
    for every attribute.
    """
    long = to_long(df, [*group, entity], attrs)
    if not keep_null:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy(*group, entity, "attribute", "value").agg(F.count(F.lit(1)).alias("n"))


def value_degrees(edges: DataFrame, group: Sequence[str] = ("split",)) -> DataFrame:
    """Per non-null value: ``n_events`` (rows) and ``n_users`` (distinct entities)."""
    return (edges.where(F.col("value").isNotNull())
            .groupBy(*group, "attribute", "value")
            .agg(F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_users")))


def _attach(edges: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join per-value statistics to edges, keeping null-valued edges apart.

    Null values never match, and sending them through the join would put
    every one of them in a single partition; they are unioned back instead.
    """
    present = join_per_value(edges.where(F.col("value").isNotNull()), stats, keys, "value", "left")
    absent = edges.where(F.col("value").isNull())
    return present.unionByName(absent, allowMissingColumns=True)


def value_popularity(df: DataFrame, entity: str, attrs: Sequence[str],
                     group: Sequence[str] = ("split",)) -> DataFrame:
    """Distinct entities per non-null attribute value: ``(group..., attribute, value, n_users)``."""
    edges = attribute_edges(df, entity, attrs, group)
    return value_degrees(edges, group).drop("n_events")


def entity_degree_stats(df: DataFrame, entity: str, attrs: Sequence[str],
                        group: Sequence[str] = ("split",)) -> DataFrame:
    """Per entity and attribute, statistics of the degrees of its distinct values.

    ``sum_events`` and ``sum_users`` sum the values' row and entity counts;
    ``max_users`` and ``mean_users`` summarise the entity counts. An entity
    with no non-null value gets sums 0 and null summaries.
    """
    edges = attribute_edges(df, entity, attrs, group, keep_null=True)
    degrees = value_degrees(edges, group)
    joined = _attach(edges, degrees, [*group, "attribute", "value"])
    return joined.groupBy(*group, entity, "attribute").agg(
        F.coalesce(F.sum("n_events"), F.lit(0)).alias("sum_events"),
        F.coalesce(F.sum("n_users"), F.lit(0)).alias("sum_users"),
        F.max("n_users").alias("max_users"),
        F.avg("n_users").alias("mean_users"),
    )


@dataclass(frozen=True)
class PairCombos:
    """The value pairs of a log, prepared once for fan-out and pair sharing.

    ``codes`` holds the log's rows with a number in place of each value, ``own`` the distinct
    ``(group..., entity, pair, va, vb)``, both with all rows of an entity in one partition. ``shared``
    has those rows of ``own`` whose value pair other entities have too, with their number ``share``.
    ``pair`` is the position in ``canonical``.
    """

    canonical: list[tuple[str, str]]
    codes: DataFrame
    own: DataFrame
    shared: DataFrame


def _code(value, seed: int):
    """A 64-bit number for a text; null for null."""
    return F.when(value.isNotNull(), F.xxhash64(F.lit(seed), value))


def value_codes(df: DataFrame, keep: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """``keep`` as it is and the texts of ``attrs`` as numbers, different ones for different texts.

    The hash is checked on all distinct values, and another one is taken if two values have the same.
    """
    values = to_long(df, [], attrs).where(F.col("value").isNotNull()).select("value").distinct()
    for seed in count():
        n, n_codes = values.agg(F.count(F.lit(1)), F.count_distinct(_code(F.col("value"), seed))).first()
        if n == n_codes:
            return df.select(*keep, *[_code(F.col(a).cast("string"), seed).alias(a) for a in attrs])


def codes_by_entity(df: DataFrame, entity: str, attrs: Sequence[str], group: Sequence[str]) -> DataFrame:
    """``value_codes`` with all rows of an entity in one partition, a task having about ``EXPANDED_ROWS``.

    Rows are sorted before they are shuffled, since an entity's rows mostly repeat the same values and so compress well.
    """
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // EXPANDED_ROWS))
    codes = value_codes(df, [*group, entity], attrs)
    return codes.sortWithinPartitions(*group, entity, *attrs).repartition(parts, *group, entity)


def maybe_repeated(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows whose ``keys`` come more than once, and few others.

    Only a short hash of each row is shuffled. Those that come more than once are marked in a bit table of bounded size,
    which every task gets.
    """
    place = F.pmod(F.col("_hash"), F.lit(64 * MARK_WORDS))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(63)
    # 40 bits are few to shuffle and seldom the same for two of a billion rows.
    hashed = rows.withColumn("_hash", F.shiftrightunsigned(F.xxhash64(*keys), 24))
    marks = (hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
             .select(word.alias("_word"), bit.alias("_bit")).groupBy("_word")
             .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")))
    return (hashed.withColumn("_word", word).join(F.broadcast(marks), "_word")
            .where(F.getbit("_bits", bit) == 1).select(*rows.columns))


def pair_combos(df: DataFrame, entity: str, pairs: Sequence[tuple[str, str]],
                group: Sequence[str] = ("split",)) -> PairCombos:
    """Number the values, bring each entity's rows together and find the value pairs that entities share.

    An entity's events mostly repeat the same value pairs, which are collapsed before anything but the log itself
    is shuffled. Of each entity's distinct pairs, only those that others may have too are shuffled, to count
    the entities of each.
    """
    canonical = canonical_pairs(pairs)
    attrs = list(dict.fromkeys(x for p in canonical for x in p))
    codes = codes_by_entity(df, entity, attrs, group)
    entries = ", ".join(f"named_struct('pair', {i}, 'va', `{a}`, 'vb', `{b}`)" for i, (a, b) in enumerate(canonical))
    own = (codes.select(*group, entity, F.expr(f"inline(array({entries}))"))
           .where(F.col("va").isNotNull() & F.col("vb").isNotNull()).distinct())
    same = [*group, "pair", "va", "vb"]
    shared = (maybe_repeated(own, same).withColumn("share", F.count(F.lit(1)).over(Window.partitionBy(*same)))
              .where(F.col("share") > 1))
    return PairCombos(canonical, codes, own, shared)


def canonical_pairs(pairs: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """Each unordered pair once, in first-seen order."""
    return list(dict.fromkeys(tuple(sorted(p)) for p in pairs))


def attribute_fanout(df: DataFrame, entity: str, pairs: Sequence[tuple[str, str]],
                     group: Sequence[str] = ("split",),
                     combos: PairCombos | None = None) -> DataFrame:
    """Per entity and ordered pair (a, b): distinct-b fan-out of the entity's a values.

    fanout(v) is the number of distinct non-null b values on rows whose a is v
    (0 when all are null). Over the entity's distinct non-null a values:
    ``fan_sum`` (0 with none), ``fan_max`` and ``fan_mean`` (null with none).

    Each entity adds its own distinct partners of a value to the value's fan-out, and a partner that
    several entities have with it is taken off again for all but one of them. So only sums per value are
    shuffled. ``combos`` may be the ``pair_combos`` of the same rows, shared with pair sharing.
    """
    combos = combos or pair_combos(df, entity, pairs, group)
    attrs = list(dict.fromkeys(x for p in combos.canonical for x in p))
    place = {a: i for i, a in enumerate(attrs)}
    first, second = (literal_array([place[p[side]] for p in combos.canonical])[F.col("pair")] for side in (0, 1))

    def partners(rows: DataFrame, weight) -> DataFrame:
        ends = F.array(F.struct(first.alias("a"), F.col("va").alias("value"), second.alias("b")),
                       F.struct(second.alias("a"), F.col("vb").alias("value"), first.alias("b")))
        return rows.select(*group, F.inline(ends), weight.alias("w"))

    repeated = combos.shared.groupBy(*group, "pair", "va", "vb").agg(F.count(F.lit(1)).alias("share"))
    fans = [f"_f{i}" for i in range(len(attrs))]
    per_value = (partners(combos.own, F.lit(1).cast("long")).unionByName(partners(repeated, 1 - F.col("share")))
                 .groupBy(*group, "a", "value")
                 .agg(*[F.sum(F.when(F.col("b") == i, F.col("w"))).alias(f) for i, f in enumerate(fans)]))
    entries = ", ".join(f"named_struct('a', {i}, 'value', `{a}`)" for a, i in place.items())
    edges = combos.codes.select(*group, entity, F.expr(f"inline(array({entries}))")).distinct()
    # Null values would all meet in one partition of the join.
    joined = (edges.where(F.col("value").isNotNull()).join(per_value, [*group, "a", "value"], "left")
              .unionByName(edges.where(F.col("value").isNull()), allowMissingColumns=True))
    stats = joined.groupBy(*group, entity, "a").agg(
        F.count("value").alias("_n"), *[F.sum(f).alias(f"{f}_sum") for f in fans], *[F.max(f).alias(f"{f}_max") for f in fans])
    wanted = set(pairs)
    targets = F.expr("array(" + ", ".join(
        "array(" + ", ".join(str(place[b]) for b in attrs if (a, b) in wanted) + ")" for a in attrs) + ")")
    out = (stats.select(*group, entity, "a", "_n", F.array(*[f"{f}_sum" for f in fans]).alias("_sums"),
                        F.array(*[f"{f}_max" for f in fans]).alias("_maxima"), F.explode(targets[F.col("a")]).alias("b")))
    names, n, total = literal_array(attrs), F.col("_n"), F.coalesce(F.col("_sums")[F.col("b")], F.lit(0))
    return out.select(*group, entity, names[F.col("a")].alias("a"), names[F.col("b")].alias("b"),
                      total.cast("long").alias("fan_sum"),
                      F.when(n > 0, F.coalesce(F.col("_maxima")[F.col("b")], F.lit(0))).cast("long").alias("fan_max"),
                      F.when(n > 0, total / n).alias("fan_mean"))


def pair_sharing(df: DataFrame, entity: str, pairs: Sequence[tuple[str, str]],
                 group: Sequence[str] = ("split",),
                 combos: PairCombos | None = None) -> DataFrame:
    """Per entity and pair (a, b): sum over its distinct (v, w) of the entities sharing them.

    The count of entities sharing a value pair does not depend on the order
    of the pair, so each unordered pair is expanded once and its result is
    emitted for every orientation in ``pairs``. Entities without a non-null
    pair get ``pair_user_sum`` 0. Each value pair counts once for the entity itself; only those
    that others have too add more. ``combos`` may be the ``pair_combos``
    of the same rows, shared with fan-out.
    """
    combos = combos or pair_combos(df, entity, pairs, group)
    order: dict[tuple[str, str], list[tuple[str, str]]] = {key: [] for key in combos.canonical}
    for a, b in pairs:
        order[tuple(sorted((a, b)))].append((a, b))
    keys = [*group, entity, "pair"]
    none = (combos.codes.select(*group, entity).distinct()
            .withColumn("pair", F.explode(F.sequence(F.lit(0), F.lit(len(combos.canonical) - 1)))))
    sums = (none.select(*keys, F.lit(0).cast("long").alias("w"))
            .unionByName(combos.own.select(*keys, F.lit(1).cast("long").alias("w")))
            .unionByName(combos.shared.select(*keys, (F.col("share") - 1).alias("w")))
            .groupBy(*keys).agg(F.sum("w").alias("pair_user_sum")))
    orientations = F.expr("array(" + ", ".join(
        "array(" + ", ".join(f"named_struct('a', '{a}', 'b', '{b}')" for a, b in order[key]) + ")"
        for key in combos.canonical) + ")")
    return (sums.withColumn("_o", F.explode(orientations[F.col("pair")]))
            .select(*group, entity, F.col("_o.a").alias("a"), F.col("_o.b").alias("b"), "pair_user_sum"))


def shared_device_users(df: DataFrame, entity: str, attrs: Sequence[str],
                        group: Sequence[str] = ("split",)) -> DataFrame:
    """Per entity and attribute: other entities reached through its distinct values.

    With d the distinct entities of a value: ``sum2 = sum(d - 1)`` and
    ``max2 = max(d) - 1`` over the entity's distinct non-null values;
    ``cl2_per = max2 / (sum2 + m)`` where m is the median of sum2 over the
    entities of the same group and attribute (null when the divisor is 0).
    """
    edges = attribute_edges(df, entity, attrs, group)
    degrees = value_degrees(edges, group).drop("n_events")
    per_entity = (join_per_value(edges, degrees, [*group, "attribute", "value"], "value")
                  .groupBy(*group, "attribute", entity)
                  .agg(F.sum(F.col("n_users") - 1).alias("sum2"),
                       (F.max("n_users") - 1).alias("max2")))
    # One median per (group, attribute): a bounded, tiny table.
    medians = per_entity.groupBy(*group, "attribute").agg(F.median("sum2").alias("_m"))
    return (per_entity.join(F.broadcast(medians), [*group, "attribute"])
            .withColumn("cl2_per", F.try_divide(F.col("max2").cast("double"),
                                                F.col("sum2") + F.col("_m")))
            .drop("_m"))


def neighbour_counts(df: DataFrame, entity: str, vias: Sequence[str],
                     targets: dict[str, Sequence[str]],
                     group: Sequence[str] = ("split",)) -> DataFrame:
    """Per entity, via column and target column: summed neighbourhood counts.

    For a non-null via value v, cnt(v) counts rows with via v and a non-null
    target and nun(v) their distinct targets. Over the entity's rows
    (repeats counting), ``sum_cnt`` and ``sum_nunique`` sum cnt and nun of the
    row's via value; rows with a null via add 0. Each entity's task collapses its repeated pairs of
    values before they are shuffled; the per-value table has one row for all targets, and
    the entity side meets it through distinct edges with their row multiplicity.
    """
    columns = list(dict.fromkeys(t for v in vias for t in targets[v]))
    place = {t: i for i, t in enumerate(columns)}
    # The entity's column may be a target too.
    codes = codes_by_entity(df.withColumn("_entity", F.col(entity)), "_entity", list(dict.fromkeys([*vias, *columns])), group)
    ends = ", ".join(f"named_struct('via', {i}, 'value', `{v}`)" for i, v in enumerate(vias))
    entries = ", ".join(f"named_struct('target', {i}, 'tval', `{t}`)" for t, i in place.items())
    wanted = F.expr("array(" + ", ".join("array(" + ", ".join(str(place[t]) for t in targets[v]) + ")" for v in vias) + ")")
    # A null target adds to neither count; a (value, target) without any
    # non-null target falls back to 0 below.
    cells = (codes.select(*group, *columns, F.expr(f"inline(array({ends}))")).where(F.col("value").isNotNull())
             .select(*group, "via", "value", F.expr(f"inline(array({entries}))"))
             .where(F.col("tval").isNotNull() & F.array_contains(wanted[F.col("via")], F.col("target")))
             .groupBy(*group, "via", "value", "target", "tval").agg(F.count(F.lit(1)).alias("c")))
    counts, nuniques = ([f"_{name}{i}" for i in place.values()] for name in ("cnt", "nun"))
    per_value = cells.groupBy(*group, "via", "value").agg(
        *[F.sum(F.when(F.col("target") == i, F.col("c"))).alias(c) for i, c in enumerate(counts)],
        *[F.count(F.when(F.col("target") == i, 1)).alias(c) for i, c in enumerate(nuniques)])
    edges = (codes.select(*group, "_entity", F.expr(f"inline(array({ends}))")).where(F.col("value").isNotNull())
             .groupBy(*group, "_entity", "via", "value").agg(F.count(F.lit(1)).alias("n")))
    per_entity = (join_per_value(edges, per_value, [*group, "via", "value"], "value")
                  .groupBy(*group, "_entity", "via").agg(*[F.sum(F.col("n") * F.col(c)).alias(c) for c in counts + nuniques]))
    grid = (codes.select(*group, "_entity").distinct()
            .withColumn("via", F.explode(F.sequence(F.lit(0), F.lit(len(vias) - 1)))))
    out = (grid.join(per_entity, [*group, "_entity", "via"], "left")
           .select(*group, "_entity", "via", F.array(*counts).alias("_counts"), F.array(*nuniques).alias("_nuniques"),
                   F.explode(wanted[F.col("via")]).alias("target")))
    return out.select(*group, F.col("_entity").alias(entity), literal_array(vias)[F.col("via")].alias("via"),
                      literal_array(columns)[F.col("target")].alias("target"),
                      F.coalesce(F.col("_counts")[F.col("target")], F.lit(0)).cast("long").alias("sum_cnt"),
                      F.coalesce(F.col("_nuniques")[F.col("target")], F.lit(0)).cast("long").alias("sum_nunique"))


def neighbour_stats(df: DataFrame, entity: str, vias: Sequence[str], columns: Sequence[str],
                    group: Sequence[str] = ("split",)) -> DataFrame:
    """Per entity, via column and numeric column: neighbourhood statistics.

    For a non-null via value v, over non-null values of the column on rows with
    via v: cnt, nun, max, min, sum, mean, sample std. ``sum_cnt`` and
    ``sum_nunique`` sum cnt and nun over the entity's rows (null via adds 0);
    ``avg_*`` average a statistic over the entity's rows where it is non-null.
    """
    plan = F.array(*[F.struct(F.lit(v).alias("via"), F.col(v).cast("string").alias("v"))
                     for v in vias])
    numbers = to_long(df.select(*group, F.explode(plan).alias("_p"), *columns)
                      .select(*group, F.col("_p.via").alias("via"), F.col("_p.v").alias("value"),
                              *columns).where(F.col("value").isNotNull()),
                      [*group, "via", "value"], columns, attr_col="column", value_col="x",
                      cast="double")
    stats = numbers.groupBy(*group, "via", "value", "column").agg(
        F.count("x").alias("cnt"), F.count_distinct("x").alias("nun"),
        F.max("x").alias("mx"), F.min("x").alias("mn"),
        F.sum("x").alias("sm"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"))
    edges = attribute_edges(df, entity, vias, group, keep_null=True).withColumnRenamed(
        "attribute", "via")
    present = join_per_value(edges.where(F.col("value").isNotNull()), stats, [*group, "via", "value"],
                             "value", "left")
    absent = (edges.where(F.col("value").isNull())
              .withColumn("column", F.explode(literal_array(list(columns)))))
    joined = present.unionByName(absent, allowMissingColumns=True)

    def avg_of(stat: str):
        weight = F.when(F.col(stat).isNotNull(), F.col("n"))
        return F.try_divide(F.sum(F.col("n") * F.col(stat)), F.sum(weight))

    return joined.groupBy(*group, entity, "via", "column").agg(
        F.coalesce(F.sum(F.col("n") * F.col("cnt")), F.lit(0)).alias("sum_cnt"),
        F.coalesce(F.sum(F.col("n") * F.col("nun")), F.lit(0)).alias("sum_nunique"),
        avg_of("mx").alias("avg_max"), avg_of("mn").alias("avg_min"),
        avg_of("sm").alias("avg_sum"), avg_of("mean").alias("avg_mean"),
        avg_of("sd").alias("avg_std"))


def popularity_stats(df: DataFrame, entity: str, attrs: Sequence[str],
                     group: Sequence[str] = ("split",)) -> DataFrame:
    """Row-weighted statistics of the popularity of an entity's values.

    A row's popularity is the number of distinct entities of its value within
    its group. Over the entity's rows with a non-null value (repeats counting):
    ``pop_mode`` (smallest on ties), ``pop_max``, ``pop_mean``, ``pop_std``
    (sample) and ``pop_median``.
    """
    edges = attribute_edges(df, entity, attrs, group)
    degrees = value_degrees(edges, group).drop("n_events")
    cells = (join_per_value(edges, degrees, [*group, "attribute", "value"], "value")
             .groupBy(entity, "attribute", F.col("n_users").alias("p"))
             .agg(F.sum("n").alias("w")))
    w = F.col("w")
    p = F.col("p").cast("double")
    total = F.sum(w)
    mean = F.sum(w * p) / total
    # Whole numbers as decimals: the two large terms differ by little.
    whole = w.cast("decimal(38, 0)") * F.col("p")
    squares = total * F.sum(whole * F.col("p")) - F.sum(whole) * F.sum(whole)
    var = squares.cast("double") / total / (total - 1)
    return cells.groupBy(entity, "attribute").agg(
        F.min_by("p", F.struct((-w).alias("nw"), F.col("p"))).alias("pop_mode"),
        F.max("p").alias("pop_max"),
        mean.alias("pop_mean"),
        F.when(total > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("pop_std"),
        F.percentile(p, 0.5, w).alias("pop_median"),
    )
