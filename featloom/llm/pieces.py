"""Encode texts to SentencePiece ids and back, in memory that doesn't grow with the text.

In a byte-pair vocabulary the encoding of a text contains that of each of its
beginnings up to the last piece: of all pieces that end at a place, just one fits
what precedes it. So a single pass keeps for each place that piece as a pointer back,
as the Viterbi algorithm does. No later piece can reach back further than the
longest piece of the vocabulary. Once the paths from all places within that reach
meet in one boundary, everything before it is final and leaves the window.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
STRETCH = 1 << 16
KNOWN_RUNS = 150_000
KNOWN_PAIRS = 500_000
KNOWN_BEGINNINGS = 200_000
COMMON_LENGTH = 8
NO_PIECE, NO_ENDING = -1, -2
NEVER = float("inf")


def model_path(folder: str | None = None) -> str:
    """The model's file in ``folder``, by default that of the environment variable ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCoder:
    """Encoder and decoder for the byte-pair SentencePiece model in ``model``."""

    def __init__(self, model: bytes) -> None:
        self._processor = processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.vocab_size()
        self._bytes = {int(processor.id_to_piece(i)[3:-1], 16): i for i in range(size) if processor.is_byte(i)}
        plain = [i for i in range(size) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
        self._ids = {processor.id_to_piece(i): i for i in plain}
        self._ranks = {piece: -processor.get_score(i) for piece, i in self._ids.items()}
        self._reach = max(map(len, self._ids))
        self._pieces = [processor.id_to_piece(i) for i in range(size)]
        self._endings = {piece[n:]: NO_PIECE for piece in self._ids for n in range(len(piece))} | self._ids
        self._fits: dict[int, bool] = {}
        self._beginnings: dict[str, int] = {}
        self._runs: dict[str, bytes] = {}
        self._older_runs: dict[str, bytes] = {}
        self._run = re.compile(self._run_pattern())
        self._texts = [b""] * size
        for piece, i in self._ids.items():
            self._texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self._bytes.items():
            self._texts[i] = bytes([byte])

    def _run_pattern(self) -> str:
        """Runs that no piece reaches across: letters or other characters, with the spaces before them."""
        inner = [piece.lstrip(SPACE) for piece in self._ids]
        if any(SPACE in piece for piece in inner):
            return "(?s).+"
        letter = re.compile(r"[^\W\d_]")
        mixed = {c for piece in inner if len({bool(letter.match(c)) for c in piece}) > 1 for c in piece if letter.match(c)}
        own = "".join(map(re.escape, sorted(mixed)))
        return rf"{SPACE}*[^\W\d_{own}]+|{SPACE}*(?:[\d_{own}]|[^\w{SPACE}])+|{SPACE}+"

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best pair again and again."""
        rank = self._ranks.get
        parts = list(text)
        ranks = [rank(text[i:i + 2], NEVER) for i in range(len(text) - 1)]
        while ranks and (best := min(ranks)) < NEVER:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], NEVER)
        return parts

    def _follows(self, left: int, right: int) -> bool:
        """Whether pieces ``left`` and ``right`` stay apart, and whole, when their text is encoded."""
        parts = [self._piece(i) for i in (left, right) if i != NO_PIECE]
        return self._merged("".join(parts)) == parts

    def _piece(self, i: int) -> str:
        return self._pieces[i] if i < len(self._pieces) else chr(i - len(self._pieces))

    def _commit(self, last: list[int], end: int) -> list[int]:
        """The ids on the path that leads to ``end``; characters without a piece turn into bytes."""
        path = []
        while end:
            path.append(last[end])
            end -= len(self._piece(last[end]))
        path.reverse()
        if max(path, default=0) < len(self._pieces):
            return path
        return [own for i in path for own in ([i] if i < len(self._pieces) else [
            self._bytes.get(b, self._processor.unk_id()) for b in self._piece(i).encode()])]

    def encode_run(self, text: str) -> list[int]:
        """The ids of one run, from a window of pointers back."""
        out: list[int] = []
        fits, endings = self._fits, self._endings
        if len(fits) >= KNOWN_PAIRS:
            fits.clear()
        beginnings = self._beginnings
        if len(beginnings) >= KNOWN_BEGINNINGS:
            beginnings.clear()
        window, known = 4 * self._reach, len(self._pieces)
        last, start = [NO_PIECE], 0  # last[n] is the piece that ends n characters after start; last[0] ends at start
        for end in range(1, len(text) + 1):
            if end <= COMMON_LENGTH:
                piece = beginnings.get(text[:end])
                if piece is not None:
                    last.append(piece)
                    continue
            for begin in range(end - 1, start - 1, -1):
                piece = endings.get(text[begin:end], NO_ENDING)
                if piece == NO_ENDING:
                    if begin < end - 1:
                        raise ValueError(f"no piece of the model fits {text[start:end]!r}")
                    piece = known + ord(text[begin])
                if piece != NO_PIECE:
                    pair = last[begin - start] << 24 | piece
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = self._follows(last[begin - start], piece)
                    if fit:
                        last.append(piece)
                        if end <= COMMON_LENGTH:
                            beginnings[text[:end]] = piece
                        break
            if end - start > window:
                alive = set(range(len(last) - self._reach, len(last)))
                while len(alive) > 1:
                    latest = max(alive)
                    alive.remove(latest)
                    alive.add(latest - len(self._piece(last[latest])))
                boundary = alive.pop()
                if boundary:
                    out += self._commit(last, boundary)
                    last, start = last[boundary:], start + boundary
        return out + self._commit(last, len(last) - 1)

    def _new_run(self, run: str) -> bytes:
        ids = self._runs.get(run) or self._older_runs.get(run)
        if ids is None:
            ids = array("i", self.encode_run(run)).tobytes()
        if len(run) <= self._reach:
            if len(self._runs) >= KNOWN_RUNS:
                self._runs, self._older_runs = {}, self._runs
            self._runs[run] = ids
        return ids

    def stretches(self, text: str) -> Iterator[bytes]:
        """The ids of a text as packed 32-bit numbers, stretch by stretch."""
        text, start = self._processor.normalize(text), 0
        while start < len(text):
            end = start + STRETCH
            runs = self._run.findall(text, start, end)
            if end < len(text):  # the last run may go on
                runs = runs[:-1] or [self._run.match(text, start)[0]]
            found = list(map(self._runs.get, runs))
            if None in found:
                found = [ids or self._new_run(run) for run, ids in zip(runs, found, strict=True)]
            yield b"".join(found)
            start += sum(map(len, runs))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        return np.frombuffer(b"".join(self.stretches(text)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts first; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self._texts.__getitem__, ids)).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def piece_ids(text: Column, model: bytes) -> Column:
    """The ids of a whole text; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder, ids, ends = _coder(model), bytearray(), [0]
        for text in texts:
            for part in coder.stretches(text.as_py() or ""):
                ids += part
            ends.append(len(ids) // 4)
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return encode(text)


def pieces_text(ids: Column, model: bytes) -> Column:
    """The text of an array of ids; null arrays are empty."""

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        coder = _coder(model)
        values, bounds = arrays.values.to_numpy(zero_copy_only=False), arrays.offsets.to_numpy()
        return pa.array([coder.decode(values[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.string())

    return decode(ids)
