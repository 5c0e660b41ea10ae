"""Secret scans. All credentials here are made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from featloom.llm.secrets import best_tags, secret_spans, tag_probabilities, train_tagger

LETTERS = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789"
PROSE = "the river runs past an old mill and its wheel turns all day while people walk along both banks to town".split()


def _key(rng, length=20):
    return "".join(rng.choice(LETTERS) for _ in range(length))


def _chains(seed):
    rng = np.random.default_rng(seed)
    for _ in range(60):
        follows = rng.normal(size=(3, 3))
        texts = np.sort(rng.integers(0, 3, size=rng.integers(1, 9)))
        yield rng.normal(size=(len(texts), 3)) * 2 + [rng.choice([0, 3]), 0, 0], follows, texts


def _score(tags, scores, follows, texts):
    return sum(scores[n, t] for n, t in enumerate(tags)) + sum(
        follows[tags[n - 1], tags[n]] for n in range(1, len(tags)) if texts[n] == texts[n - 1])


def test_decoded_tags_are_the_best_of_all():
    for scores, follows, texts in _chains(1):
        best = max(itertools.product(range(3), repeat=len(texts)), key=lambda tags: _score(tags, scores, follows, texts))
        assert best_tags(scores, follows, texts).tolist() == list(best)


def test_tag_probabilities_sum_over_all_sequences():
    for scores, follows, texts in itertools.islice(_chains(2), 20):
        every = list(itertools.product(range(3), repeat=len(texts)))
        weights = np.exp([_score(tags, scores, follows, np.zeros(len(texts))) for tags in every])
        expected = sum(np.eye(3)[list(tags)] * w for tags, w in zip(every, weights)) / weights.sum()
        padded = np.concatenate((scores, np.ones((2, 3))))[None]
        single, pairs = tag_probabilities(padded, follows, (np.arange(len(texts) + 2) < len(texts))[None])
        assert np.allclose(single[0, :len(texts)], expected) and pairs.sum() == pytest.approx(len(texts) - 1)


def _plain_spans(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_scan_keeps_the_patterns_and_adds_unnamed_keys(spark):
    rng = random.Random(5)

    def prose(n):
        return " ".join(rng.choice(PROSE) for _ in range(n))

    texts = [f"{prose(30)} {rng.choice(['password', 'api_key', 'Token', 'secret'])}{rng.choice([': ', '=', ' = '])}{_key(rng)} {prose(30)}"
             for _ in range(250)] + [prose(60) for _ in range(250)]
    odd = [None, "", " ", "é secret:token:abcdef token='añb' API_KEY=\"x.y=z/1\"", "AKIA" + "A1" * 8, "AKIAAKIA12", "ab12" * 9 + "é" + "0f" * 12,
           "paſsword=abcdefg toKen: abcdefg", "x" * 70_000 + " password=" + "q1" * 40_000]
    unnamed = [f"{prose(30)} login = {_key(rng)} {prose(30)}" for _ in range(40)]
    clean = [prose(80) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tagger = train_tagger(docs)
    tried = spark.createDataFrame(list(enumerate(odd + unnamed + clean + texts)), "doc_id long, text string").withColumn("found", F.lit(1))
    rows = tried.select("doc_id", "text", secret_spans(F.col("text"), tagger).alias("spans")).orderBy("doc_id").collect()
    for row in rows:
        assert [tuple(s) for s in row["spans"] if s["kind"] != "tagged"] == _plain_spans(row["text"] or "")
    new, none = rows[len(odd):][:40], rows[len(odd) + 40:][:40]
    assert sum(any(r["text"][s["start"]:s["end"]] == r["text"].split(" = ")[1].split()[0] for s in r["spans"]) for r in new) >= 36
    assert not any(r["spans"] for r in none)
    assert train_tagger(docs.limit(0)) and docs.limit(0).select(secret_spans(F.col("text"), tagger)).count() == 0
