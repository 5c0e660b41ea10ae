"""Toxicity and quality models on small texts made up for the test."""

import pytest
from pyspark.sql import functions as F

from featloom.llm.labelled import held_out
from featloom.llm.quality import quality_score, train_quality
from featloom.llm.toxicity import toxicity_score, train_toxicity

PLAIN = ["the garden was green and quiet today", "we walked along the river for hours", "a train left the old station late"]


def _labelled(spark, bad, column):
    """Every third text is bad; labels of the two kinds are made up."""
    rows = [(i, f"{PLAIN[i // 3 % 3]} number {i}" + (f" {bad(i)}" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(r[0], r[2]) for r in rows], f"doc_id long, {column} int")


def _held_out_accuracy(docs, labels, score, column, threshold):
    scored = docs.withColumn("score", score).join(labels, "doc_id").where(held_out(F.col("doc_id")))
    return scored.agg(F.avg(((F.col("score") >= threshold) == (F.col(column) == 1)).cast("double"))).first()[0]


def test_toxicity_is_learned_and_inflected_forms_are_caught(spark):
    docs, labels = _labelled(spark, lambda i: f"you are a grumpelwort{'abcdefghij'[i % 10]}", "toxic")
    machine = train_toxicity(docs, labels)
    assert _held_out_accuracy(docs, labels, toxicity_score(F.col("text"), machine), "toxic", 0.7) > 0.98
    long_text = " ".join(PLAIN[:1] * 12_000)
    texts = spark.createDataFrame([(1, "", 0), (2, None, 0), (3, long_text, 0), (4, long_text + " grumpelwortz", 0)],
                                  "doc_id long, text string, score int")
    scores = dict(texts.select("doc_id", toxicity_score(F.col("text"), machine)).collect())
    assert scores[1] == scores[2] < 0.7 and scores[3] < 0.7 <= scores[4]


def test_quality_is_learned_from_repetition(spark):
    docs, labels = _labelled(spark, lambda i: " ".join([f"word{i}"] * 30), "quality")
    labels = labels.withColumn("quality", 1 - F.col("quality"))
    model = train_quality(docs, labels)
    assert _held_out_accuracy(docs, labels, quality_score(F.col("text"), model), "quality", 0.5) > 0.98


@pytest.mark.parametrize("train, column, score", [(train_toxicity, "toxic", toxicity_score), (train_quality, "quality", quality_score)])
def test_models_without_labels_or_documents_give_one_score(spark, train, column, score):
    docs = spark.createDataFrame([(1, "a b"), (None, None), (1, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None)], f"doc_id long, {column} int")
    model = train(docs, labels)
    assert len({row[0] for row in docs.select(score(F.col("text"), model)).collect()}) == 1
    assert docs.limit(0).select(score(F.col("text"), model)).count() == 0
