"""Find passwords, access keys and other secrets in texts.

Patterns find secrets that stand after a telling name or look like keys of known
kinds. A linear-chain conditional random field learns from those how secrets look and
what stands around them, and tags others: each word begins a secret, goes on with one, or is
outside. The most likely tags of a text are found by the Viterbi algorithm. Where a word
is outside whatever its neighbours are, the chain is cut, so only short pieces are left to decode.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.llm.labelled import number_lists
from featloom.llm.word_spans import LETTER_OR_DIGIT, LOWER_CASE, SpanHashes, word_spans

ASSIGN, ACCESS, HEX, TAGGED = KINDS = ("assign", "access", "hex", "tagged")
# The group is the secret itself, which has a least length.
ASSIGNED = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ASSIGN_NAMES = (b"passw", b"secret", b"token", b"api")
LEAST_ASSIGNED = 6
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX_DIGITS = re.compile(rb"[0-9a-f]{24,}")

OUTSIDE, BEGIN, INSIDE = range(3)
SAMPLE_TEXTS = 6000
WINDOW = 24
WINDOWS_PER_TEXT = 6
ROUNDS = 120
STRETCH_BYTES = 1 << 21

WORDS = 1 << 12
SHAPES = 16 * 8
# Features of a word, with the number of values of each: its shape and that of its neighbours, how often it changes
# between letters, capitals and digits, itself and the words before it (hashed), the signs around it, and the file's signs and digits.
FEATURE_SIZES = (SHAPES, SHAPES, SHAPES, 8 * 8, WORDS, WORDS, WORDS, 4 * 128, 128, 8 * 2, 8 * 2)
_FIRST = np.cumsum((0, *FEATURE_SIZES[:-1]))

_LOWER, _UPPER, _DIGIT = (np.zeros(256, bool) for _ in range(3))
_LOWER[97:123] = _UPPER[65:91] = _DIGIT[48:58] = True
_CLASS = (_LOWER + 2 * _UPPER + 3 * _DIGIT).astype(np.int64)
_COUNTS = _LOWER.astype(np.int64) + (_UPPER.astype(np.int64) << 16) + (_DIGIT.astype(np.int64) << 32)
_SIGNS = np.zeros(256, bool)
_SIGNS[list(b"=:{}[]\"'<>/\\_;#")] = True


class Tagger(NamedTuple):
    """Weights of each feature value (rows) and of each tag after another."""

    features: np.ndarray
    follows: np.ndarray


def pattern_spans(text: bytes) -> list[tuple[int, int, int, int]]:
    """``(start, end, kind, start of the secret)`` in bytes, of what the patterns find, by start and kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [(*m.span(), 0, m.start(1)) for m in ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= LEAST_ASSIGNED]
    if b"AKIA" in text:
        found += [(*m.span(), 1, m.start()) for m in ACCESS_KEY.finditer(text)]
    found += [(*m.span(), 2, m.start()) for m in HEX_DIGITS.finditer(text)]
    return sorted(found, key=lambda span: (span[0], span[2]))


def _log_level(counts: np.ndarray) -> np.ndarray:
    """0 for none, 1 for one, 2 up to 3, 3 up to 7, ... at most 7."""
    return np.minimum(np.frexp(counts.astype(np.float64))[1], 7)


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each word, one column per feature; a neighbour in another text doesn't count."""
    counts = np.concatenate(([0], np.cumsum(_COUNTS[data])))
    packed = counts[ends] - counts[starts]
    lower, upper, digit = packed & 0xFFFF, packed >> 16 & 0xFFFF, packed >> 32 & 0xFFFF
    length = ends - starts
    size = np.minimum(length // 4, 7)
    shape = ((lower > 0) + 2 * (upper > 0) + 4 * (digit > 0) + 8 * (lower + upper + digit < length)) * 8 + size
    classes = _CLASS[data]
    changes = np.concatenate(([0], np.cumsum(np.diff(classes, prepend=classes[:1]) != 0)))
    changed = changes[ends] - changes[starts + 1]
    word = (SpanHashes(LOWER_CASE[data]).of(starts, ends) % np.uint64(WORDS)).astype(np.int64)
    same_text = np.diff(rows, prepend=-1) == 0

    def before(values: np.ndarray, default: int) -> np.ndarray:
        return np.where(same_text, np.concatenate(([default], values[:-1])), default)

    last = before(word, 0)
    gap = np.where(same_text, starts - np.concatenate(([0], ends[:-1])), 0)
    sign = np.where(gap > 0, data[np.maximum(starts - 1, 0)] & 127, 0) + 128 * np.minimum(gap, 3)
    same_next = np.append(same_text[1:], False)[:len(rows)]
    next_sign = np.where(same_next, data[np.minimum(ends, len(data) - 1)] & 127, 0)
    next_shape = np.where(same_next, np.append(shape[1:], 0)[:len(rows)], 0)
    # Of the whole file: signs and digits in a thousand bytes.
    texts, of_text = np.unique(rows, return_inverse=True)
    first, final = starts[np.searchsorted(rows, texts)], ends[np.searchsorted(rows, texts, "right") - 1]
    signs, digits = (np.concatenate(([0], np.cumsum(flags[data]))) for flags in (_SIGNS, _DIGIT))
    size_of_text = np.maximum(final - first, 1)
    sign_level = _log_level((signs[final] - signs[first]) * 1000 // size_of_text)
    digit_level = _log_level((digits[final] - digits[first]) * 1000 // size_of_text)
    key_like = (digit > 0) & (length >= 8)
    values = (shape, before(shape, 0), next_shape, _log_level(changed) * 8 + size, word, last, before(last, 0), sign, next_sign,
              sign_level[of_text] * 2 + key_like, digit_level[of_text] * 2 + key_like)
    return np.stack([first_row + value for first_row, value in zip(_FIRST, values, strict=True)], axis=1).astype(np.int32)


def _stretches(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Parts of about ``STRETCH_BYTES``, of whole texts, with the number of the first."""
    start, size = 0, 0
    for n, length in enumerate(pc.binary_length(texts).to_pylist()):
        size += length
        if size >= STRETCH_BYTES:
            yield start, texts.slice(start, n + 1 - start)
            start, size = n + 1, 0
    if start < len(texts):
        yield start, texts.slice(start)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of some texts, their words' starts and ends there and numbers of texts, and the texts' own starts."""
    sizes = np.array(pc.binary_length(texts).to_pylist(), np.int64)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    for data, starts, ends, rows in word_spans(texts, LETTER_OR_DIGIT, piece_bytes=int(bounds[-1]) + 1):
        return data, starts, ends, rows, bounds
    return np.zeros(0, np.uint8), *(np.zeros(0, np.int64),) * 3, bounds


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of words around secrets that the patterns find, and as many from elsewhere, with their features and tags."""
    for batch in batches:
        for _, texts in _stretches(batch["text"].cast(pa.large_binary())):
            data, starts, ends, rows, bounds = _words(texts)
            if not len(starts):
                continue
            features, tags = word_features(data, starts, ends, rows), np.zeros(len(starts), np.int32)
            chosen = []
            for n, text in enumerate(texts):
                low, high = np.searchsorted(rows, [n, n + 1]).tolist()
                centres = []
                for _, end, _, secret in pattern_spans(text.as_py()):
                    a, b = np.searchsorted(ends, bounds[n] + secret, "right"), np.searchsorted(starts, bounds[n] + end)
                    tags[a:b] = INSIDE
                    tags[a:a + 1] = BEGIN
                    centres.append(int(a))
                # Spread evenly: the sample is small, so a text with many secrets gives a few.
                centres = centres[::-(-len(centres) // WINDOWS_PER_TEXT) or 1]
                centres += np.linspace(low, high, len(centres) + 3, dtype=int)[1:-1].tolist()
                chosen += [(max(low, c - WINDOW // 2), min(high, c + WINDOW // 2)) for c in centres]
            windows = [(features[a:b].ravel(), tags[a:b]) for a, b in chosen if a < b]
            yield pa.record_batch([pa.array([w[k] for w in windows], pa.list_(pa.int32())) for k in (0, 1)], ["features", "tags"])


def tag_probabilities(scores: np.ndarray, follows: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For chains of equal length: the probability of each tag at each place, and of each pair of tags over all places.

    ``scores`` is ``(chains, places, tags)``; only the first places of a chain are ``real``.
    """
    places = scores.shape[1]
    own, step = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(follows)
    forward, backward, totals = np.empty_like(own), np.ones_like(own), np.ones(own.shape[:2])
    forward[:, 0] = own[:, 0] / own[:, 0].sum(1, keepdims=True)
    for n in range(1, places):
        reached = (forward[:, n - 1] @ step) * own[:, n]
        totals[:, n] = reached.sum(1)
        forward[:, n] = np.where(real[:, n, None], reached / totals[:, n, None], forward[:, n - 1])
    pairs = np.zeros_like(step)
    for n in range(places - 1, 0, -1):
        rest = own[:, n] * backward[:, n] / totals[:, n, None] * real[:, n, None]
        pairs += step * (forward[:, n - 1].T @ rest)
        backward[:, n - 1] = np.where(real[:, n, None], rest @ step.T, backward[:, n])
    return forward * backward * real[..., None], pairs


def word_scores(columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sum of each word's weights, one row of scores per word."""
    total = np.zeros((columns.shape[1], weights.shape[1]), weights.dtype)
    for column in columns:
        total += weights.take(column, axis=0)
    return total


def fit_tagger(features: list[np.ndarray], tags: list[np.ndarray], rounds: int = ROUNDS, penalty: float = 0.02) -> Tagger:
    """The weights under which the given tags are most likely, by gradient steps of adapted size over all windows."""
    columns, rows, kinds = len(FEATURE_SIZES), sum(FEATURE_SIZES), 3
    weights, follows = np.zeros((rows, kinds)), np.zeros((kinds, kinds))
    if not tags:
        weights[:, OUTSIDE] = 1.0
        return Tagger(weights.astype(np.float32), follows)
    real = np.arange(WINDOW) < np.array(list(map(len, tags)))[:, None]
    values, given = np.concatenate(features).reshape(-1, columns).T.astype(np.int64), np.zeros(real.shape, np.int64)
    given[real] = np.concatenate(tags)
    wanted = np.eye(kinds)[given] * real[..., None]
    wanted_pairs = np.zeros_like(follows)
    both = real[:, 1:]
    np.add.at(wanted_pairs, (given[:, :-1][both], given[:, 1:][both]), 1)
    scores = np.zeros((*real.shape, kinds))
    squares = [np.full_like(weights, 1e-8), np.full_like(follows, 1e-8)]
    for _ in range(rounds):
        scores[real] = word_scores(values, weights)
        single, pairs = tag_probabilities(scores, follows, real)
        missing = (wanted - single)[real].T
        step = np.stack([sum(np.bincount(column, tag, rows) for column in values) for tag in missing], axis=1)
        for target, gradient, square in zip((weights, follows), (step - penalty * weights, wanted_pairs - pairs - penalty * follows), squares):
            square += gradient ** 2
            target += 0.3 * gradient / np.sqrt(square)
    return Tagger(weights.astype(np.float32), follows)


def train_tagger(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Tagger:
    """Learn from what the patterns find in about ``sample_texts`` different texts, chosen by their hash."""
    share = sample_texts / max(docs.count(), 1)
    sample = (docs.select("text").where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(1 << 32)) < int(share * (1 << 32))))
              .distinct().limit(2 * sample_texts))
    windows = sample.mapInArrow(_training_windows, "features array<int>, tags array<int>").toArrow()
    return fit_tagger(*(number_lists(windows[name]) for name in ("features", "tags")))


def best_tags(scores: np.ndarray, follows: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The best sequence of tags for the words of each text."""
    tags = np.zeros(len(scores), np.int64)
    if not len(scores):
        return tags
    # How much a tag can gain over being outside from its neighbours, whatever they are; there may be none.
    into, out = (np.vstack((m - m[:, [OUTSIDE]], np.zeros(3))).max(0) for m in (follows, follows.T))
    open_words = (scores[:, 1:] - scores[:, [OUTSIDE]] + (into + out)[1:] >= 0).any(1)
    at = np.flatnonzero(open_words)
    if not len(at):
        return tags
    starts = at[(np.diff(at, prepend=-2) > 1) | (np.diff(texts[at], prepend=-1) != 0)]
    lengths = np.diff(np.searchsorted(at, starts), append=len(at))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    after_word = (starts > 0) & (texts[starts - 1] == texts[starts])
    ends = starts + lengths
    before_word = np.append(texts, -1)[ends] == texts[ends - 1]
    best = scores[starts] + after_word[:, None] * follows[OUTSIDE]
    final, came_from = np.empty_like(best), []
    for step in range(1, int(lengths[0]) + 1):
        still = int(np.searchsorted(-lengths, -step))  # the longer chains come first
        final[still:len(best)] = best[still:]
        if still:
            reached = best[:still, :, None] + follows
            came_from.append(reached.argmax(1))
            best = reached.max(1) + scores[starts[:still] + step]
    tag = (final + before_word[:, None] * follows[:, OUTSIDE]).argmax(1)
    for step in range(int(lengths[0]) - 1, -1, -1):
        here = int(np.searchsorted(-lengths, -step))
        tags[starts[:here] + step] = tag[:here]
        if step:
            tag[:here] = came_from[step - 1][np.arange(here), tag[:here]]
    return tags


def _tagged_spans(texts: pa.Array, tagger: Tagger) -> dict[int, list[tuple[int, int]]]:
    """By text, the spans (in bytes) of words tagged as secrets."""
    data, starts, ends, rows, bounds = _words(texts)
    features = word_features(data, starts, ends, rows) if len(starts) else np.zeros((0, len(FEATURE_SIZES)), np.int32)
    tags = best_tags(word_scores(features.T, tagger.features), tagger.follows, rows)
    found: dict[int, list[tuple[int, int]]] = {}
    previous = -1
    for word in np.flatnonzero(tags).tolist():
        row = int(rows[word])
        span = int(starts[word] - bounds[row]), int(ends[word] - bounds[row])
        spans = found.setdefault(row, [])
        if tags[word] == INSIDE and previous == word - 1 and spans:
            spans[-1] = spans[-1][0], span[1]
        else:
            spans.append(span)
        previous = word
    return found


def secret_spans(text: Column, tagger: Tagger) -> Column:
    """An array of ``(kind, start, end)`` in characters, the end exclusive, by start and then kind, in the order of ``KINDS``.

    What the patterns find is always there; ``tagged`` spans are those of the tagger that share nothing with it. Null and
    empty texts have none.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find(texts: pa.Array) -> pa.Array:
        result = []
        for _, part in _stretches(pc.fill_null(texts, "").cast(pa.large_binary())):
            tagged = _tagged_spans(part, tagger)
            for n, text in enumerate(part):
                text = text.as_py()
                spans = [span[:3] for span in pattern_spans(text)]
                own = len(spans)
                spans += [(a, b, 3) for a, b in tagged.get(n, ()) if not any(a < end and start < b for start, end, _ in spans[:own])]
                spans.sort(key=lambda span: (span[0], span[2]))
                if spans and not text.isascii():
                    characters = np.concatenate(([0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)))
                    spans = [(int(characters[a]), int(characters[b]), kind) for a, b, kind in spans]
                result.append([{"kind": KINDS[kind], "start": a, "end": b} for a, b, kind in spans])
        return pa.array(result, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return find(text)
