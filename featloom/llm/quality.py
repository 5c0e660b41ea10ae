"""Quality scores from supervised subword embeddings.

Every word and every run of two to four bytes inside a word has a learned
vector, found by hashing. So has the event that a word follows itself. A text is
the mean of its vectors, weighted by how often they occur, and a softmax layer
turns the mean into the odds of good text. ``PRIOR`` zero vectors join the mean,
so that a few words alone can't condemn a short text. Case and punctuation stay,
as they tell much about quality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.llm.labelled import number_lists, training_features
from featloom.llm.word_spans import NOT_SPACE, SpanHashes, word_spans

GOOD_FROM = 0.5
TRAINING_ROWS = 3000
RUNS = (2, 3, 4)
PRIOR = 40
AGAIN = 0


def _buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _follows_itself(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether a word equals the one before it in the same text."""
    return (words == np.roll(words, 1)) & (rows == np.roll(rows, 1)) & (np.arange(len(words)) > 0)


def _row_counts(texts: pa.Array, bits: int) -> pa.Array:
    """For every text its distinct buckets and how often each occurs."""
    found = [np.zeros(0, np.int64)]
    counts = [np.zeros(0, np.int64)]
    for data, starts, ends, rows in word_spans(texts):
        hashes = SpanHashes(data)
        words = hashes.of(starts, ends)
        both = [(rows << bits) | _buckets(words, bits), (rows[_follows_itself(words, rows)] << bits) | AGAIN]
        for run in RUNS:
            sizes = np.maximum(ends - starts - run + 1, 0)
            places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            both.append((np.repeat(rows, sizes) << bits) | _buckets(hashes.of(places, places + run), bits))
        both = np.sort(np.concatenate(both))
        first = np.flatnonzero(np.diff(both, prepend=-1))
        found.append(both[first])
        counts.append(np.diff(first, append=len(both)))
    found, counts = np.concatenate(found), np.concatenate(counts)
    order = np.argsort(found, kind="stable")
    found, counts = found[order], counts[order]
    first = np.flatnonzero(np.diff(found, prepend=-1))
    counts = np.add.reduceat(counts, first) if len(first) else counts
    found = found[first]
    bounds = np.searchsorted(found >> bits, np.arange(len(texts) + 1)).astype(np.int32)
    pairs = pa.StructArray.from_arrays(
        [pa.array((found & ((1 << bits) - 1)).astype(np.int32)), pa.array(counts.astype(np.int32))], ["bucket", "count"])
    return pa.ListArray.from_arrays(pa.array(bounds), pairs)


def bucket_counts(text: Column, bits: int) -> Column:
    """The hashed words and byte runs of a text, with their counts."""

    @F.arrow_udf("array<struct<bucket: int, count: int>>")
    def counts(texts: pa.Array) -> pa.Array:
        return _row_counts(texts, bits)

    return counts(text)


@dataclass
class SubwordClassifier:
    """A mean of hashed vectors under a softmax layer with two outputs."""

    bits: int
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def scorer(self) -> TextScorer:
        """The same model for scoring: the layer is linear, so a bucket needs only its share of the log odds."""
        return TextScorer(self.bits, self.vectors @ (self.layer[:, 1] - self.layer[:, 0]),
                          float(self.bias[1] - self.bias[0]))


@dataclass
class TextScorer:
    bits: int
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        totals, sizes = np.zeros(len(texts)), np.zeros(len(texts))
        for data, starts, ends, rows in word_spans(texts):
            hashes = SpanHashes(data)
            words = hashes.of(starts, ends)
            again = _follows_itself(words, rows)
            values = self.weights[_buckets(words, self.bits)] + again * self.weights[AGAIN]
            counts = 1.0 + again
            for run in RUNS:
                running = np.zeros(len(data) + 1)
                own = self.weights[_buckets(hashes.windows(run), self.bits)]
                np.cumsum(own, out=running[1:len(own) + 1])
                after = np.maximum(ends - run + 1, starts)
                values += running[after] - running[starts]
                counts += after - starts
            totals += np.bincount(rows, values, len(texts))
            sizes += np.bincount(rows, counts, len(texts))
        return 1 / (1 + np.exp(-np.clip(totals / (sizes + PRIOR) + self.bias, -30, 30)))


def fit_classifier(buckets: list[np.ndarray], counts: list[np.ndarray], labels: np.ndarray, bits: int,
                   width: int = 4, epochs: int = 4, rate: float = 5.0, seed: int = 7) -> SubwordClassifier:
    """Fit vectors and layer together by stochastic gradient descent in batches of 32 texts."""
    rng = np.random.default_rng(seed)
    vectors, layer = np.zeros((1 << bits, width), np.float32), np.zeros((width, 2))
    share = np.array([(labels == 0).sum() + 1, (labels == 1).sum() + 1]) / (len(labels) + 2)
    model = SubwordClassifier(bits, vectors, layer, np.log(share))
    if len(set(labels)) < 2:
        return model
    known, dense = np.unique(np.concatenate(buckets), return_inverse=True)
    split = np.cumsum([len(b) for b in buckets])[:-1]
    buckets = np.split(dense, split)
    shares = [c / (c.sum() + PRIOR) for c in counts]
    own = rng.uniform(-1 / width, 1 / width, (len(known), width))
    layer[:] = rng.normal(0, 0.5, (width, 2))
    steps, step = epochs * -(-len(labels) // 32), 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(labels)), -(-len(labels) // 32)):
            now = rate * (1 - step / steps)
            step += 1
            means = np.stack([shares[i] @ own[buckets[i]] for i in batch])
            logits = means @ layer + model.bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            back = error @ layer.T
            layer -= now * means.T @ error / len(batch)
            model.bias -= now * error.mean(axis=0)
            for i, change in zip(batch, back, strict=True):
                own[buckets[i]] -= now * shares[i][:, None] * change
    vectors[known] = own
    return model


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, bits: int = 18) -> SubwordClassifier:
    """Fit on a sample of at most ``rows`` labelled documents that aren't held out.

    Only their bucket counts reach the driver: at most ``2 ** bits`` pairs for
    each. Without labels of both kinds, every text gets the same score.
    """
    features = bucket_counts(F.col("text"), bits)
    sample = training_features(docs, labels, "quality", features, rows).select(
        "id", "label", F.col("features.bucket").alias("buckets"), F.col("features.count").alias("counts"))
    sample = sample.toArrow().sort_by("id")
    return fit_classifier(number_lists(sample["buckets"]), number_lists(sample["counts"]), sample["label"].to_numpy(), bits)


def quality_score(text: Column, model: SubwordClassifier) -> Column:
    """The score of a whole text, 0 to 1; null and empty texts get that of the bias alone."""
    scorer = model.scorer()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scorer.scores(texts))

    return score(text)
