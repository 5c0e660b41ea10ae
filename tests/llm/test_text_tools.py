"""Token ids, address rules, source mixes, licence scans and shards on small rows."""

import fnmatch
import os
import random
import re
import zlib

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from featloom.llm.licences import scan_licences
from featloom.llm.mixing import cyclic_weights, mix_sources, repeat_documents
from featloom.llm.pieces import PieceCoder, model_path, piece_ids, pieces_text
from featloom.llm.sharding import deal_to_shards
from featloom.llm.url_rules import GlobAutomaton, SiteRule, judge_urls

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR isn't set")
    with open(model_path(), "rb") as file:
        return file.read()


def test_pieces_equal_the_library_and_come_back(spark, model):
    rng = random.Random(1)
    texts = ["".join(rng.choice(" \n\tab cdetheing.,;()_²3é中ñ🙂-") for _ in range(rng.randint(0, 80))) for _ in range(1500)]
    texts += ["", "theing" * 30_000, "a" * 5000, " " * 100, "x" + " " * 37 + "y", "The river, 2.5 km long. " * 4000]
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    coder = PieceCoder(model)
    for text in texts:
        ids = coder.encode(text).tolist()
        assert ids == plain.encode(text) and coder.decode(ids) == text
    df = spark.createDataFrame([(1, "Hello world"), (2, None), (3, "")], "doc_id long, text string")
    found = df.withColumn("ids", piece_ids(F.col("text"), model)).withColumn("back", pieces_text(F.col("ids"), model)).collect()
    assert [r["back"] for r in found] == ["Hello world", "", ""] and found[1]["ids"] == []


def test_globs_match_as_regular_expressions_do():
    import pyarrow as pa

    rng = random.Random(2)
    globs = ["", "*", "**", "a*b", "*.net/**", "**/x*", *("".join(rng.choice("ab/.*") for _ in range(rng.randint(1, 12))) for _ in range(60))]
    texts = ["", *("".join(rng.choice("ab/.") for _ in range(rng.randint(0, 12))) for _ in range(300))]
    found = GlobAutomaton(globs).matches(pa.array(texts))
    for n, glob in enumerate(globs):
        pattern = "".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p)) for p in re.findall(r"\*\*|\*|[^*]", glob))
        assert [bool(re.fullmatch(pattern, t)) for t in texts] == found[:, n].tolist(), glob
    assert fnmatch.fnmatch("a.b", "a*b")


def test_longest_site_rule_decides(spark):
    rules = [SiteRule("com/", "allow"), SiteRule("example.com/en/", "block"), SiteRule("www.example.com/en/", "allow"), SiteRule("net/es/", "block")]
    urls = {"http://www.example.com/en/x": ("www.example.com/en/", "allow"), "HTTP://M.Example.COM/en/?q": ("example.com/en/", "block"),
            "http://example.com/fr/": ("com/", "allow"), "http://example.com": (None, "allow"), "http://xnet/es/": (None, "allow"),
            "http://a.net/es/": ("net/es/", "block"), "http://b.org/net/es/": (None, "allow"), "no address": (None, "block"),
            None: (None, "block"), "": (None, "block"), "http://a.net/" + "es/" * 9000: ("net/es/", "block")}
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()} == dict(enumerate(urls.values()))


def test_mix_reaches_capped_targets(spark):
    sizes = {"a": 300, "b": 40, "c": 60, None: 20}
    rows = [(i, "w " * (1 + i % 5), source) for source, n in sizes.items() for i in range(n)] + [(None, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs, cyclic_weights((3, 1, 2)), 1.5).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    words = {s: sum(1 + i % 5 for i in range(n)) for s, n in sizes.items()}
    targets = {r["source_size"]: r["target"] for r in found}
    capped = {s for s in words if targets[words[s]] == 2 * words[s]}
    weight = {"a": 3, "b": 1, "c": 2, None: 1}
    level = (1.5 * sum(words.values()) - sum(2 * words[s] for s in capped)) / sum(weight[s] for s in words if s not in capped)
    assert all(targets[words[s]] == pytest.approx(min(2 * words[s], level * weight[s])) for s in words)
    taken = mix_sources(docs, cyclic_weights((3, 1, 2)), 1.5)
    assert all(r["taken"] <= 2 * r["size"] for r in taken.collect())
    assert all(abs(r[1] - r[2]) <= 8 for r in taken.groupBy("source_size").agg(F.sum("taken"), F.first("target")).collect())
    mixed = repeat_documents(docs.withColumn("repeats", F.lit(0)), cyclic_weights((3, 1, 2)), 1.5)
    assert mixed.columns == [*docs.columns, "repeats"] and mixed.count() == taken.agg(F.sum("repeats")).first()[0]
    assert mix_sources(docs.limit(0), cyclic_weights((1,)), 1.5).count() == 0


def test_pipeline_mix_goes_on_past_a_source_without_words(spark):
    rows = [(i, "w w w", "a" if i < 60 else "b") for i in range(80)] + [(80, None, "empty"), (81, " ", "empty"), (82, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = {r["source"]: r["count"] for r in corpus_pipeline.mix(spark, docs, "").groupBy("source").count().collect()}
    assert set(mixed) == {"a", "b"} and sum(mixed.values()) == pytest.approx(120, abs=2)
    unweighted = mix_sources(docs, F.when(F.col("source") == "a", 1.0).otherwise(0.0), 1.0).groupBy("source_size").agg(F.max("target"))
    assert dict(map(tuple, unweighted.collect())) == {180: 240, 60: 0, 0: 0}


def test_pipeline_mix_keeps_all_of_a_large_source_beside_many_small_ones(spark):
    docs = spark.createDataFrame([(i, "w w w", "large" if i < 300 else f"s{i % 100}") for i in range(900)], "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "").groupBy("doc_id").count().collect()
    assert len(mixed) == 900 and max(r["count"] for r in mixed) == 2
    assert sum(r["count"] for r in mixed) == pytest.approx(1350, abs=101)  # each source ends within a document of its target


def test_licence_places_match_a_plain_scan(spark):
    rng = random.Random(4)
    words = ["cc", "by", "CC", "general", "public", "license", "all", "rights", "reserved", "mit", "é", "x9"]
    texts = ["", None, "Released under the MIT License.", "cc by " * 3000] + [" ".join(rng.choice(words) for _ in range(60)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit(1))
    for row in scan_licences(docs, PHRASES).collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row["doc_id"]] or "").lower())
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(own)) if own[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
            len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    assert scan_licences(docs, PHRASES).where("doc_id = 2").first()["labels"] == "mit"


def test_shards_move_only_to_the_new_one(spark):
    rows = [(i, f"text é {i % 50}", 1) for i in range(4000)] + [(5, "again", 1), (None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = deal_to_shards(docs, [1.0, 1.0, 2.0]).collect()
    texts = {r[0]: r[1] for r in rows[:-2]}
    assert all(r["grown_shard"] in (r["shard"], 3) for r in found)
    counts = {}
    for r in found:
        counts.setdefault(r["shard"], []).append(r["slot"])
        if r["doc_id"] not in (5, None):
            text = texts[r["doc_id"]].encode()
            assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
    assert all(sorted(slots) == list(range(len(slots))) for slots in counts.values())
    assert 0.4 < len(counts[2]) / len(found) < 0.6 and 0.15 < sum(r["grown_shard"] == 3 for r in found) / len(found) < 0.25
