"""The corpus pipeline: from raw documents to token ids, one operator per stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns they came with; the last returns token ids. ``run`` writes every
stage's result to the cluster's shared folder and reads it for the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.llm.mixing import repeat_documents
from featloom.llm.pieces import model_path, piece_ids
from featloom.llm.quality import GOOD_FROM, quality_score, train_quality
from featloom.llm.simhash import one_of_each_component
from featloom.llm.storage import hold_text_batches
from featloom.llm.toxicity import TOXIC_FROM, toxicity_score, train_toxicity
from featloom.session import work_dir

# Every document comes once; weights deal out the rest of the mix. They grow slower than a source's words, so that small sources repeat more.
WEIGHT_POWER = 0.8
MIX_SHARE = 1.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    hold_text_batches(spark)
    machine = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score(F.col("text"), machine) < TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model takes for good text."""
    hold_text_batches(spark)
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= GOOD_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    hold_text_batches(spark)
    return one_of_each_component(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with words once, and more often in sources with weight for it."""
    return repeat_documents(docs, F.pow("source_size", F.lit(WEIGHT_POWER)), MIX_SHARE, least_epochs=1.0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    hold_text_batches(spark)
    with open(model_path(), "rb") as file:
        model = file.read()
    return docs.select("doc_id", "source", piece_ids(F.col("text"), model).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; every run writes to a new folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, f"corpus/{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
