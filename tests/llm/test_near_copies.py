"""SimHash groups, vector groups and vector search against brute force."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from featloom.llm import cells, simhash, vector_search
from featloom.llm.components import connected_components
from featloom.llm.simhash import one_of_each_component, simhash_components
from featloom.llm.vector_dedup import near_duplicate_vectors
from featloom.llm.vector_search import top_inner_products


def _components(links, nodes):
    names = {n: n for n in nodes}
    while True:
        before = dict(names)
        for a, b in links:
            names[a] = names[b] = min(names[a], names[b])
        if names == before:
            return names


def _number(doc_id):
    return -1 if doc_id is None else doc_id


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_components_of_chains_stars_and_repeated_links(spark):
    rng = np.random.default_rng(3)
    links = [(i, i + 1) for i in range(12)] + [(100, i) for i in range(101, 120)] + rng.integers(200, 230, (20, 2)).tolist()
    links = [tuple(map(int, pair)) for pair in links + links[:5]]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = _components(links, {n for a, b in links if a != b for n in (a, b)})
    assert found == want


def test_simhash_groups_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 500, 400)
    rows = [(i, " ".join(f"W{w}" for w in np.where(rng.random(400) < 0.01, 7, base))) for i in range(150)]
    rows += [(200, ""), (201, None), (202, "one two"), (203, "ONE\ttwo"), (203, "ONE\ttwo"), (204, "Ärger ärger"), (None, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash")).withColumn("key", F.lit(1))
    monkeypatch.setattr(simhash, "TILE", 16)
    found = simhash_components(docs).collect()
    prints = {text: _plain_fingerprint(text) for _, text in rows}
    assert sorted((_number(r[0]), r[1] % 2**64) for r in found) == sorted((_number(i), prints[t]) for i, t in rows)
    ids = [(i, prints[t]) for i, t in rows if i is not None]
    want = _components([(a, b) for a, p in ids for b, q in ids if (p ^ q).bit_count() <= 2], {i for i, _ in ids})
    assert {r[0]: r[2] for r in found if r[0] is not None} == want
    kept = one_of_each_component(docs)
    assert kept.columns == docs.columns
    assert sorted(_number(r[0]) for r in kept.collect()) == sorted([-1, *set(want.values())])


def test_large_groups_meet_in_small_cells_once(spark):
    rows = spark.range(500).select("id", (F.col("id") % 2).alias("key"))
    dealt = cells.deal_to_cells(rows.union(spark.createDataFrame([(900, 7)])), "key", "id", 40).collect()
    met = {}
    for a in dealt:
        met.setdefault((a["key"], a["low"], a["high"]), []).append(a)
    pairs = [(a["id"], b["id"]) for own in met.values() for a in own for b in own
             if a["id"] < b["id"] and (a["low"] == a["high"] or a["tile"] != b["tile"])]
    assert max(map(len, met.values())) < 130
    assert len(pairs) == len(set(pairs)) == 2 * 250 * 249 // 2


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters of close vectors, with odd ones made up for the test."""
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + rng.normal(size=16) * 0.12).tolist()) for i in range(600)]
    rows += [(700 + i, rows[0][1]) for i in range(30)]
    rows += [(800, None), (801, []), (802, [0.0] * 16), (803, [float("nan")] * 16), (804, [None] * 16), (805, [1.0, 2.0]), (806, [2.0, 4.0])]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_vector_groups_find_nearly_all_links_and_no_false_ones(vectors):
    rows, df = vectors
    found = {r["vec_id"]: r for r in near_duplicate_vectors(df.withColumn("links", F.lit(0))).collect()}
    good = [(i, np.array(v)) for i, v in rows if i < 800]
    units = np.stack([v / np.linalg.norm(v) for _, v in good])
    close = units @ units.T >= 0.9
    want = close.sum(axis=1) - 1
    links = np.array([found[i]["n_links"] for i, _ in good])
    assert (links <= want).all() and links.sum() >= 0.9 * want.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i and found[i]["kept"] for i in range(800, 805))
    assert found[806]["component_id"] == 805 and len(found) == len(rows)
    assert all(found[700 + i]["component_id"] == found[0]["component_id"] for i in range(30))


def test_search_matches_brute_force(vectors, monkeypatch):
    rows, df = vectors
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    found = {}
    for r in top_inner_products(df, F.col("vec_id") % 10 == 0).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    good = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows if i < 800 or i == 802}
    for query in (i for i in good if i % 10 == 0):
        scores = sorted((-int(good[query] @ v), i) for i, v in good.items() if i != query)[:5]
        assert found[query] == {n: (i, -s) for n, (s, i) in enumerate(scores, 1)}


def test_empty_tables(spark, vectors):
    none = vectors[1].limit(0)
    assert near_duplicate_vectors(none).count() == 0 and top_inner_products(none, F.col("vec_id") % 10 == 0).count() == 0
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
