"""Training samples of labelled documents."""

from pyspark.sql import functions as F

from featloom.llm.labelled import training_features


def test_sample_comes_from_given_documents_whatever_their_columns(spark):
    docs = (spark.range(30).select((F.col("id") * 1000).alias("doc_id"), F.lit("a text").alias("text"))
            .withColumns({"_id": F.lit(1), "_label": F.lit(2), "label": F.lit(3), "id": F.lit(4), "features": F.lit(5)}))
    labels = spark.range(30_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    learned = docs.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1).select("doc_id").collect()
    found = training_features(docs, labels, "toxic", F.length("text"), 25).collect()
    assert len(found) == min(25, len(learned)) and {r["id"] for r in found} <= {r["doc_id"] for r in learned}
    assert all((r["label"], r["features"]) == (0, 6) for r in found)
