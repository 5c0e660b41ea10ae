"""Runs of repeated words against a search over all periods."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from featloom.llm.repeats import collapse_runs, find_runs, lyndon_lengths


def _plain_runs(items, least):
    n, found = len(items), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and items[end] == items[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _plain_lyndon(items):
    return [next(n for n in range(len(items) - i, 0, -1) if all(items[i:i + n] < items[i + k:i + n] for k in range(1, n)))
            for i in range(len(items))]


def _sequences():
    rng = random.Random(3)
    for _ in range(700):
        letters = rng.randint(1, 4)
        items = [rng.randrange(letters) for _ in range(rng.randint(0, 45))]
        if rng.random() < 0.5:
            unit = [rng.randrange(letters) for _ in range(rng.randint(1, 9))]
            items += unit * rng.randint(1, 6) + unit[:rng.randrange(len(unit))] + items[:9]
        yield items


def test_lyndon_lengths():
    for items in _sequences():
        codes = np.unique(items, return_inverse=True)[1].tolist() if items else []
        assert lyndon_lengths(codes) == _plain_lyndon(codes)


@pytest.mark.parametrize("least", [2, 7, 12])
def test_runs_equal_a_plain_search(least):
    for items in _sequences():
        assert find_runs(np.array(items, np.int64), least) == _plain_runs(items, least), items


def test_texts_without_their_repetitions(spark):
    texts = {1: "a b c " * 5 + "end", 2: None, 3: "", 4: " \n\t ", 5: "no word comes twice here", 6: "x " * 60_000,
             7: "é ü  q\x0b" * 9, 8: "start " + "one two three four five six seven " * 2 + "one stop"}
    docs = spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id long, text string").withColumns({"runs": F.lit(1), "kept": F.lit(2)})
    found = docs.select("doc_id", collapse_runs(F.col("text")).alias("found")).select("doc_id", "found.*").collect()
    by_doc = {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["kept"]) for r in found}
    assert len(found) == 9 and by_doc == {
        1: ([(0, 15, 3)], "a b c end"), 2: ([], ""), 3: ([], ""), 4: ([], ""), 5: ([], texts[5]), 6: ([(0, 60_000, 1)], "x"),
        7: ([(0, 18, 2)], "é ü  q"), 8: ([(1, 15, 7)], "start one two three four five six seven stop")}
    assert docs.limit(0).select(collapse_runs(F.col("text"))).count() == 0
