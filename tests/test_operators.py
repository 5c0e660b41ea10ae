"""Hand-worked cases, brute-force comparisons and invariance laws of the operators."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from featloom.functions import columns as C
from featloom.operators import aggregates, folds, graph
from featloom.operators.ranking import ranked
from featloom.operators.reshape import to_long
from featloom.plans import user_features
from featloom.sources import tables
from featloom.sources.tables import TRANSACTION_LOG, read_table

# Made-up events (user, ip, mac) with a repeated row, a null mac and a null ip.
EVENTS = [(1, "a", "x"), (1, "a", "x"), (1, "b", "x"), (2, "a", "y"), (3, "a", "x"),
          (3, "c", None), (4, None, "z")]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame([("train", u, i, m) for u, i, m in EVENTS],
                                 "split string, uid long, ip string, mac string")


def test_popularity_mean(spark, events):
    got = {r.uid: r.pop_mean for r in graph.popularity_stats(events, "uid", ["ip"]).collect()}
    assert got[1] == pytest.approx(7 / 3) and got[2] == 3 and got[3] == 2 and 4 not in got


def test_degree_sums(spark, events):
    got = {r.uid: r.sum_users for r in graph.entity_degree_stats(events, "uid", ["ip"]).collect()}
    assert got == {1: 4, 2: 3, 3: 4, 4: 0}


def test_fanout_and_pair_sharing(spark, events):
    fan = {r.uid: r.fan_sum for r in graph.attribute_fanout(events, "uid", [("ip", "mac")]).collect()}
    assert fan == {1: 3, 2: 2, 3: 2, 4: 0}
    share = {r.uid: r.pair_user_sum
             for r in graph.pair_sharing(events, "uid", [("ip", "mac")]).collect()}
    assert share == {1: 3, 2: 1, 3: 2, 4: 0}


def test_shared_device_users(spark, events):
    rows = {r.uid: (r.sum2, r.max2, r.cl2_per)
            for r in graph.shared_device_users(events, "uid", ["ip"]).collect()}
    for uid in (1, 2, 3):
        assert rows[uid][:2] == (2, 2) and rows[uid][2] == pytest.approx(0.5)
    assert 4 not in rows


def test_each_entity_collapses_its_pairs_before_they_are_shuffled(events, capsys):
    combos = graph.pair_combos(events, "uid", [("ip", "mac"), ("mac", "ip")])
    combos.own.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert combos.own.count() == 4
    assert sorted((r.uid, r.share) for r in combos.shared.collect()) == [(1, 2), (3, 2)]


def test_rows_that_surely_do_not_repeat_are_left_out(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") < 19_000, F.col("id")).otherwise(F.col("id") % 500).alias("k"), "id")
    repeated = {i for i in range(20_000) if i < 500 or i >= 19_000}
    kept = [r["id"] for r in graph.maybe_repeated(rows, ["k"]).collect()]
    assert len(kept) == len(set(kept)) < len(repeated) + 50
    assert repeated <= set(kept)


def test_neighbour_counts_example(spark):
    rows = spark.createDataFrame([("train", u, ip) for u, ip in
                                  [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "a")]],
                                 "split string, uid long, ip1 string")
    out = graph.neighbour_counts(rows, "uid", ["ip1"], {"ip1": ["uid"]})
    got = {r.uid: r.sum_cnt for r in out.collect()}
    assert got[1] == 9


def test_neighbours_are_counted_from_rows_brought_together_by_entity(events, capsys):
    graph.neighbour_counts(events, "uid", ["ip"], {"ip": ["mac", "uid"]}).explain()
    below = capsys.readouterr().out.partition("tval#")[2].split("Exchange ")[1:]
    assert any(part.startswith("hashpartitioning(split#") and ", _entity#" in part.partition(")")[0] for part in below)


def test_corrected_skew(spark):
    df = spark.createDataFrame([(1, float(x)) for x in [1, 2, 2, 10]] +
                               [(2, 1.0)] * 3 + [(3, 1.0)] * 2, "k long, x double")
    got = {r.k: r.skew for r in aggregates.numeric_profile(df, ["k"]).collect()}
    assert got[1] == pytest.approx(1.922522, abs=1e-6) and got[2] == 0.0 and got[3] is None


def test_geohash_and_list_lengths(spark):
    df = spark.createDataFrame([("ezs42", "a#b#"), ("", ""), ("EZS42", None)],
                               "g string, packed string")
    rows = df.select(C.geohash_decode("g").alias("c"),
                     F.size(C.split_list("packed", "#", True)).alias("n")).collect()
    assert rows[0].c.latitude == pytest.approx(42.60498, abs=1e-5)
    assert rows[0].c.longitude == pytest.approx(-5.60303, abs=1e-5)
    assert rows[1].c is None and rows[2].c is None
    assert rows[0].n == 3 and rows[1].n == 1


def test_ranked_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 5), rnd.choice([0, 1])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, s int, y int").repartition(5)
    out = ranked(df, [F.col("s").desc(), F.col("id").asc()], running={"pos": F.col("y")},
                 buckets=7).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    running = 0
    want = {}
    for rank, (i, _, y) in enumerate(expected, start=1):
        running += y
        want[i] = (rank, running)
    assert {r.id: (r.rank, r.pos) for r in out} == want


def test_ranked_within_groups(spark):
    rows = [(i, i % 3, i % 2) for i in range(90)]
    df = spark.createDataFrame(rows, "id long, g int, y int")
    out = ranked(df, [F.col("g").asc(), F.col("id").asc()], within=["g"],
                 running={"c": F.col("y")}, buckets=4).collect()
    for g in range(3):
        members = sorted(r for r in rows if r[1] == g)
        running = 0
        for rank, (i, _, y) in enumerate(members, start=1):
            running += y
            row = next(r for r in out if r.id == i)
            assert (row.rank, row.c) == (rank, running)


def test_folds_balanced_and_stable(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(300)]
    df = spark.createDataFrame(rows, "uid long, label int")
    a = {r.uid: (r.label, r.fold) for r in folds.stratified_folds(df, "uid", "label", 5).collect()}
    b = {r.uid: (r.label, r.fold)
         for r in folds.stratified_folds(df.repartition(3).orderBy(F.rand(1)), "uid", "label", 5)
         .collect()}
    assert a == b
    for label in (0, 1):
        sizes = [sum(1 for v in a.values() if v == (label, f)) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_holdout_exact_size(spark):
    df = spark.createDataFrame([(f"d{i}",) for i in range(67)], "device_id string")
    out = folds.holdout_split(df, "device_id", 0.3).collect()
    assert sum(r.holdout for r in out) == math.ceil(0.3 * 67)


def test_results_do_not_depend_on_partitioning(spark, events):
    a = sorted(graph.attribute_fanout(events, "uid", [("ip", "mac"), ("mac", "ip")]).collect())
    b = sorted(graph.attribute_fanout(events.repartition(4), "uid",
                                      [("ip", "mac"), ("mac", "ip")]).collect())
    assert a == b


def test_to_long_keeps_nulls(spark, events):
    long = to_long(events, ["uid"], ["ip", "mac"])
    assert long.count() == 2 * len(EVENTS)


def test_statistics_of_a_very_common_value_are_joined_in_parts(spark):
    # Made-up edges: all but a few accounts share one address.
    rows = spark.range(400_000).select(F.col("id").alias("uid"), F.when(F.col("id") % 50 == 0, F.col("id").cast("string"))
                                      .otherwise("common").alias("mac"), F.lit("train").alias("split"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = graph.shared_device_users(rows.repartition(8), "uid", ["mac"])
        largest = found.agg(F.max("sum2"), F.count("*")).collect()
        per_value = graph.entity_degree_stats(rows.repartition(8), "uid", ["mac"])
        per_value.collect()
        assert "skew=true" in per_value._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert tuple(largest[0]) == (391_999, 400_000)


def test_behaviour_features_count_every_category_and_bucket(spark, sf0001):
    vocabulary = user_features.behaviour_vocabulary(spark, sf0001).localCheckpoint()
    places = {(r["log"], r["attribute"], r["value"]): r["place"] for r in vocabulary.collect()}
    found = {r["uid"]: r for r in user_features.behaviour_user_features(spark, sf0001, vocabulary).collect()}
    rows = read_table(spark, sf0001, TRANSACTION_LOG, ["uid", "channel", "merchant"]).collect()
    channels = Counter((r["uid"], str(r["channel"])) for r in rows if r["channel"] is not None)
    merchants = Counter((r["uid"], r["merchant"] if ("transaction", "merchant", r["merchant"]) in places else "THE_OTHER") for r in rows)
    for attribute, counts in (("channel", channels), ("merchant", merchants)):
        own = {uid for uid, _ in counts}
        for (log, a, value), place in places.items():
            if (log, a) == ("transaction", attribute):
                assert all(found[uid][f"transaction_count_{attribute}_{place}_n"] == counts[uid, value] for uid in own)
    assert channels and merchants


def test_approximate_distinct_counts(spark):
    rows = spark.range(60_000).selectExpr("id % 3 AS k", "IF(id % 3 = 0, NULL, CAST(id % IF(id % 3 = 1, 21, 30000) AS STRING)) AS v")
    exact = {r.k: r.n for r in rows.groupBy("k").agg(F.count_distinct("v").alias("n")).collect()}
    found = {r.k: r.n for r in rows.groupBy("k").agg(aggregates.approx_distinct(F.col("v")).alias("n")).collect()}
    assert exact[0] == found[0] == 0 and exact[1] == found[1] == 7
    assert found[2] == pytest.approx(exact[2], rel=0.05)
    blank = spark.createDataFrame([("",), (None,), ("",)], "v string")
    assert blank.agg(aggregates.approx_distinct(F.col("v"))).first()[0] == 1


def test_approximate_counts_of_all_columns_take_each_row_once(spark, capsys):
    rows = spark.createDataFrame([(1, "a", 1.0), (1, "b", None), (1, "a", 2.5), (2, None, None)], "uid long, x string, y double")
    found = aggregates.approx_attribute_nunique(rows, "uid", ["x", "y"])
    assert {(r.uid, r.attribute): r.n_distinct_approx for r in found.collect()} == {(1, "x"): 2, (1, "y"): 2, (2, "x"): 0, (2, "y"): 0}
    found.explain()
    assert "Expand" not in capsys.readouterr().out.rpartition("Exchange")[2]


def test_large_splits_are_spread(spark, monkeypatch):
    monkeypatch.setattr(tables, "SPREAD_ROWS", 100)
    assert tables.spread(spark.range(0, 2000, 1, 8)).rdd.getNumPartitions() == 20
    assert tables.spread(spark.range(0, 2000, 1, 30)).rdd.getNumPartitions() == 30
