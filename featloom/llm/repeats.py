"""Runs in a text's words: stretches that repeat themselves every few words.

A run is a stretch of words with smallest period ``q``, at least ``2 * q`` long, that
can't be extended. Every run contains its period as a Lyndon word, one smaller than all its
own endings, that is the longest one to start at its place when words are ordered
one way or the other. So there are at most two candidates for each place. The first
phase of Baier's suffix sorter finds them: it collects places in groups that begin with the
same Lyndon word, and ends with that word's length for each place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WORDS = 12
RUNS = "array<struct<start: long, length: long, period: long>>"
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def lyndon_lengths(codes: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place; ``codes`` are 0, 1, ... without gaps.

    Groups are taken from the largest to the smallest. Each member looks for the nearest place before it
    that lies in a smaller group; that place's word grows by those of the members that found it, and
    it moves to a new group just above its old one.
    """
    n, groups = len(codes), max(codes, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(groups)]
    for place, code in enumerate(codes, 1):
        members[code].append(place)
    group = [-1, *codes]
    size, below, above = [1] * groups, list(range(-1, groups - 1)), [*range(1, groups), -1]
    # Places whose groups are still to come, linked in both directions; 0 and n + 1 are the ends.
    before, after = list(range(-1, n + 1)), list(range(1, n + 3))
    lengths, current = [0] * (n + 1), groups - 1
    while current >= 0:
        length, found = size[current], {}
        for place in members[current]:
            if group[place] == current:
                lengths[place] = length
                left, right = before[place], after[place]
                before[right], after[left] = left, right
                if left:
                    found[left] = found.get(left, 0) + 1
        for times in sorted(set(found.values()), reverse=True):
            moved: dict[int, int] = {}
            for place, n_found in found.items():
                if n_found == times:
                    old = group[place]
                    new = moved.get(old)
                    if new is None:
                        new = moved[old] = len(members)
                        members.append([])
                        size.append(size[old] + times * length)
                        below.append(old)
                        above.append(above[old])
                        if above[old] >= 0:
                            below[above[old]] = new
                        above[old] = new
                    group[place] = new
                    members[new].append(place)
        current = below[current]
    return lengths[1:]


def _common(codes: list[int], a: int, b: int) -> int:
    """How many items from ``a`` and ``b`` on are equal; the last item of ``codes`` occurs once."""
    same, step = 0, 1
    while codes[a + same:a + same + step] == codes[b + same:b + same + step]:
        same += step
        step *= 2
    while step > 1:
        step //= 2
        if codes[a + same:a + same + step] == codes[b + same:b + same + step]:
            same += step
    return same


def _runs_of_roots(codes: np.ndarray, lengths: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """The runs around those Lyndon words that go on to their left or right."""
    n, places = len(codes), np.arange(len(codes))
    ends = places + lengths
    goes_on = np.append(codes, -1)[ends] == codes
    goes_on[1:] |= codes[:-1] == codes[ends[1:] - 1]
    there, back = [*codes.tolist(), -1], [*codes[::-1].tolist(), -1]
    seen: dict[int, int] = {}  # by period: the end of the last stretch, which no later place of it needs to extend again
    for place, period in zip(places[goes_on].tolist(), lengths[goes_on].tolist(), strict=True):
        if place + period <= seen.get(period, 0):
            continue
        end = place + period + _common(there, place, place + period)
        start = place - _common(back, n - place - period, n - place)
        seen[period] = end
        if end - start >= max(least, 2 * period):
            yield start, end - start, period


def _repeated_stretches(codes: np.ndarray, words: int) -> list[tuple[int, int]]:
    """Stretches covered by windows of ``words`` words that occur more than once.

    A run of twice as many words consists of such windows, so none lies outside or across.
    """
    factors = np.random.default_rng(1).integers(1 << 63, size=words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    count = len(codes) - words + 1
    windows = np.zeros(count, np.uint64)
    for n, factor in enumerate(factors):
        windows += codes[n:n + count].astype(np.uint64) * factor
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return []
    starts = np.flatnonzero(np.isin(windows, repeated))
    first = np.diff(starts, prepend=-words - 1) > words
    last = np.append(first[1:], True)
    return list(zip(starts[first].tolist(), (starts[last] + words).tolist(), strict=True))


def find_runs(codes: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``least`` items, by start and period."""
    if len(codes) < max(least, 2):
        return []
    runs = set()
    for start, end in _repeated_stretches(codes, max(least // 2, 1)):
        part = np.unique(codes[start:end], return_inverse=True)[1]
        for ordered in (part, part.max() - part):
            lengths = np.array(lyndon_lengths(ordered.tolist()))
            runs.update((start + place, length, period) for place, length, period in _runs_of_roots(ordered, lengths, least))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(text: Column, least: int = LEAST_WORDS) -> Column:
    """A struct of a text's ``runs`` and of ``kept``, its words without their repetitions, joined by one space.

    Words are what white space of ASCII separates; of every run, the words after its first period are left out of
    ``kept``. Null, empty and blank texts have no runs and an empty ``kept``.
    """

    @F.arrow_udf(f"struct<runs: {RUNS}, kept: string>")
    def collapse(texts: pa.Array) -> pa.Array:
        all_runs, all_kept = [], []
        for text in texts.cast(pa.large_binary()):
            words = (text.as_py() or b"").split()
            number: dict[bytes, int] = {}
            codes = np.fromiter((number.setdefault(word, len(number)) for word in words), np.int64, len(words))
            runs = find_runs(codes, least)
            if runs:
                keep = np.ones(len(words), bool)
                for start, length, period in runs:
                    keep[start + period:start + length] = False
                words = compress(words, keep.tolist())
            all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            all_kept.append(b" ".join(words))
        return pa.StructArray.from_arrays([pa.array(all_runs, _ARROW_RUNS), pa.array(all_kept, pa.binary()).cast(pa.string())],
                                          ["runs", "kept"])

    return collapse(text)
