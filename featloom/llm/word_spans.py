"""Words of Arrow text columns as numpy spans and hashes, in pieces of bounded size.

A column's UTF-8 bytes lie in one buffer, so words are found and hashed for
many texts at once without making a Python string for any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def byte_class(chars: bytes) -> np.ndarray:
    """A table of 256 flags, set for ``chars``."""
    flags = np.zeros(256, bool)
    flags[np.frombuffer(chars, np.uint8)] = True
    return flags


NOT_SPACE = ~byte_class(WHITE_SPACE)
LETTER_OR_DIGIT = byte_class(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its rows' offsets in them; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def _cut(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray, at: int) -> int:
    """The first place from ``at`` on where no word is torn: a gap between words or a text's end."""
    end = int(offsets[np.searchsorted(offsets, at)])
    while at < end:
        gap = np.flatnonzero(~word_byte[data[at:min(at + 4096, end)]])
        if len(gap):
            return at + int(gap[0])
        at += 4096
    return end


def word_spans(texts: pa.Array, word_byte: np.ndarray = NOT_SPACE,
               piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces ``(data, starts, ends, rows)``: word ``i`` of a piece is ``data[starts[i]:ends[i]]`` in text ``rows[i]``.

    A long text spans several pieces, so memory doesn't grow with its length.
    """
    data, offsets = text_buffer(texts)
    at, stop = int(offsets[0]), int(offsets[-1])
    while at < stop:
        end = stop if at + piece_bytes >= stop else _cut(data, offsets, word_byte, at + piece_bytes)
        piece = data[at:end]
        inside = np.zeros(len(piece) + 2, bool)
        inside[1:-1] = word_byte[piece]
        first = np.zeros(len(piece) + 1, bool)
        own = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)]
        first[own - at] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
        yield piece, starts, ends, np.searchsorted(offsets, starts + at, "right") - 1
        at = end


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


class SpanHashes:
    """64-bit hashes of any spans of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << int(len(data)).bit_length()
        self._powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of every run of ``length`` bytes, by its start."""
        count = max(len(self._sums) - length, 0)
        return self._mixed((self._sums[length:] - self._sums[:count]) * self._inverse[:count])

    @staticmethod
    def _mixed(hashes: np.ndarray) -> np.ndarray:
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIX
        hashes ^= hashes >> np.uint64(29)
        return hashes
