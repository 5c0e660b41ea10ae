"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words and of their beginnings, each hashed to one of
``2 ** bits`` terms; beginnings catch an insult in all its inflected forms. The
machine adds a weight for every term and, for every pair of terms, the product
of their factor vectors. So it can learn that an insult beside the name of a
group counts for more than both do apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.llm.labelled import number_lists, training_features
from featloom.llm.word_spans import LETTER_OR_DIGIT, LOWER_CASE, SpanHashes, word_spans

TOXIC_FROM = 0.7
TRAINING_ROWS = 6000
BEGINNINGS = (4, 5, 6, 7)


def _distinct(numbers: np.ndarray) -> np.ndarray:
    numbers = np.sort(numbers)
    return numbers[np.diff(numbers, prepend=-1) != 0]


def text_terms(texts: pa.Array, bits: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, terms)``: every distinct hashed term of every text, or those ``wanted``, ordered by text."""
    found = [np.zeros(0, np.int64)]
    for data, starts, ends, rows in word_spans(texts, LETTER_OR_DIGIT):
        hashes = SpanHashes(LOWER_CASE[data])
        for length in (None, *BEGINNINGS):
            if length:
                longer = ends - starts > length
                starts, ends, rows = starts[longer], ends[longer], rows[longer]
            own = hashes.of(starts, ends if length is None else starts + length)
            terms = (own >> np.uint64(64 - bits)).astype(np.int64)
            both = (rows << bits) | terms
            found.append(_distinct(both if wanted is None else both[wanted[terms]]))
    both = _distinct(np.concatenate(found))
    return both >> bits, both & ((1 << bits) - 1)


def terms_column(text: Column, bits: int) -> Column:
    """The distinct hashed words of a text as an array."""

    @F.arrow_udf("array<int>")
    def terms(texts: pa.Array) -> pa.Array:
        rows, found = text_terms(texts, bits)
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32), found.astype(np.int32))

    return terms(text)


def _sums(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sums of ``values`` by row; ``rows`` is sorted."""
    bounds = np.searchsorted(rows, np.arange(count + 1))
    running = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return running[bounds[1:]] - running[bounds[:-1]]


@dataclass
class FactorizationMachine:
    """Second-order factorization machine for texts as sets of hashed terms."""

    bits: int
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
        factors = self.factors[terms]
        pairs = (_sums(factors, rows, count) ** 2 - _sums(factors ** 2, rows, count)).sum(axis=1) / 2
        return self.bias + _sums(self.weights[terms], rows, count) + pairs

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, terms = text_terms(texts, self.bits, self.weights != 0)
        return 1 / (1 + np.exp(-np.clip(self.logits(rows, terms, len(texts)), -30, 30)))


def telling_terms(terms: np.ndarray, labels: np.ndarray, share: float, least_evidence: float) -> np.ndarray:
    """Terms whose toxic share departs from ``share``, that of all documents, by a chi-square of ``least_evidence``."""
    size = int(terms.max(initial=0)) + 1
    seen, toxic = np.bincount(terms, minlength=size), np.bincount(terms, labels, size)
    return np.flatnonzero((toxic - seen * share) ** 2 >= least_evidence * np.maximum(seen, 5) * share * (1 - share))


def fit_machine(documents: list[np.ndarray], labels: np.ndarray, bits: int, factors: int = 4, epochs: int = 40,
                rate: float = 0.3, least_evidence: float = 20.0, shrink: float = 1e-4,
                seed: int = 7) -> FactorizationMachine:
    """Fit by AdaGrad on the balanced log loss over the terms that tell the labels apart.

    The other terms stay at zero: thousands of them meet in a long text, where
    their noise would drown an insult.
    """
    rng = np.random.default_rng(seed)
    machine = FactorizationMachine(bits, 0.0, np.zeros(1 << bits), np.zeros((1 << bits, factors)))
    if len(set(labels)) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        machine.bias = float(np.log(share / (1 - share)))
        return machine
    vocabulary = telling_terms(np.concatenate(documents).astype(np.int64),
                               np.repeat(labels, [len(d) for d in documents]), labels.mean(), least_evidence)
    number = np.full(1 << bits, -1)
    number[vocabulary] = np.arange(len(vocabulary))
    documents = [known[known >= 0] for known in (number[d] for d in documents)]
    size = len(vocabulary)
    w, v = np.zeros(size), rng.normal(0, 0.01, (size, factors))
    bias, bias_sum = 0.0, 1e-6
    w_sum, v_sum = np.full(size, 1e-6), np.full((size, factors), 1e-2)
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for _ in range(epochs):
        order = rng.permutation(len(documents))
        for at in range(0, len(order), 64):
            batch = order[at:at + 64]
            terms = np.concatenate([documents[i] for i in batch])
            rows = np.repeat(np.arange(len(batch)), [len(documents[i]) for i in batch])
            total = _sums(v[terms], rows, len(batch))
            pairs = (total ** 2 - _sums(v[terms] ** 2, rows, len(batch))).sum(axis=1) / 2
            logits = bias + _sums(w[terms], rows, len(batch)) + pairs
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[batch]) * balance[batch] / len(batch)
            bias_sum += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_sum)
            used = np.unique(terms)
            step = np.bincount(terms, error[rows], size)[used] + shrink * w[used]
            w_sum[used] += step ** 2
            w[used] -= rate * step / np.sqrt(w_sum[used])
            for f in range(factors):
                step = np.bincount(terms, error[rows] * (total[rows, f] - v[terms, f]), size)[used] + 30 * shrink * v[used, f]
                v_sum[used, f] += step ** 2
                v[used, f] -= rate * step / np.sqrt(v_sum[used, f])
    machine.bias = bias
    machine.weights[vocabulary], machine.factors[vocabulary] = w, v
    return machine


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, bits: int = 18) -> FactorizationMachine:
    """Fit on a sample of at most ``rows`` labelled documents that aren't held out.

    Only their hashed terms reach the driver: at most ``2 ** bits`` numbers for
    each. Without labels of both kinds, every text gets the same score.
    """
    sample = training_features(docs, labels, "toxic", terms_column(F.col("text"), bits), rows).toArrow().sort_by("id")
    return fit_machine(number_lists(sample["features"]), sample["label"].to_numpy(), bits)


def toxicity_score(text: Column, machine: FactorizationMachine) -> Column:
    """The score of a whole text, 0 to 1; null and empty texts get that of the bias alone."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(machine.scores(texts))

    return score(text)
