"""Held-out split and bounded training samples of labelled documents."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: about a third of all, by the CRC-32 of its id. A null id isn't."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_features(docs: DataFrame, labels: DataFrame, label: str, features: Column, rows: int,
                      doc_id: str = "doc_id") -> DataFrame:
    """``(label, features)`` of at most ``rows`` labelled documents that aren't held out.

    The sample is the same on every run: of the labelled ids that ``docs`` holds, those with the smallest hashes. Only
    its ids are sent to the executors, so the texts stay where they are read.
    """
    docs = docs.drop("_id", "_label")  # names of the sample's own columns
    chosen = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col(doc_id)))
              .join(docs.select(doc_id), doc_id, "left_semi")
              .groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    return (docs.join(F.broadcast(chosen), docs[doc_id] == chosen["_id"])
            .select(F.col("_id").alias("id"), F.col("_label").alias("label"), features.alias("features")))


def number_lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """A column of number lists, one numpy array each."""
    return [part.values.to_numpy()[a:b] for part in column.chunks for a, b in pairwise(part.offsets.to_pylist())]
