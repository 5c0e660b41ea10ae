"""Line up the tokens that two tokenizers make of the same text, and count which ids belong together.

Both tokenizers cut the same bytes. Where both end a token, a group ends; two tokens
are linked if they share bytes. Most groups hold one token of each side, with the same
bytes: a table from one vocabulary to the other, made beforehand, names the partner, so
such links are counted in a vector as long as the vocabulary. Only the other links
are counted by pair of ids in a shuffle.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featloom.llm.pieces import SPACE, model_path
from featloom.session import work_dir

# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
STRETCH_BYTES = 1 << 21
COMMON_PAIRS = 1 << 20
ALIGNED = """row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,
             twins array<int>, twin_links array<int>, pairs array<long>, pair_links array<int>"""


class Vocabularies(NamedTuple):
    """The files' contents: a byte-level vocabulary (JSON) and a SentencePiece model."""

    byte_level: bytes
    pieces: bytes


def read_vocabularies(folder: str | None = None) -> Vocabularies:
    """Both vocabularies from ``folder``, by default that of the environment variable ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as byte_level, \
            open(model_path(folder), "rb") as pieces:
        return Vocabularies(byte_level.read(), pieces.read())


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are and the others, in order, as U+0100 and up."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class TokenAligner:
    """Encodes texts with both vocabularies (A: byte-level, B: pieces) and lines the tokens up."""

    def __init__(self, vocabularies: Vocabularies) -> None:
        model = json.loads(vocabularies.byte_level)["model"]
        byte = _byte_of_character()
        special = {t["id"] for t in json.loads(vocabularies.byte_level)["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items() if i not in special}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level vocabulary don't follow its merges")
        self._byte_level = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._pieces = pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.pieces)
        self.size_a, self.size_b = max(model["vocab"].values()) + 1, pieces.vocab_size()
        self._a = [b""] * self.size_a
        for token, i in ranks.items():
            self._a[i] = token
        self._b = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
                   else pieces.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.size_b)]
        self._length_a, self._length_b = (np.array(list(map(len, texts)), np.int64) for texts in (self._a, self._b))
        same_bytes = {token: i for i, token in enumerate(self._b)}
        self.twin = np.array([same_bytes.get(token, -1) for token in self._a], np.int64)
        most = max(self.size_a, self.size_b)
        self._numbers = [f"{i}{mark}".encode() for mark in (",", "|", ";", "") for i in range(most)]
        self._most = most

    def _encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both sides, or none at all if a side doesn't give back the text's bytes."""
        if text:
            a, b = self._byte_level.encode_ordinary(" " + text), self._pieces.encode(text)
            whole = (" " + text).encode()
            if b"".join(map(self._a.__getitem__, a)) == whole == b"".join(map(self._b.__getitem__, b)):
                return a, b
        return [], []

    def align(self, texts: list[str | None], digest: bool) -> dict[str, pa.Array]:
        """The columns of ``ALIGNED`` from ``n_a`` on, for some texts."""
        both = [self._encode(text) for text in texts]
        docs = np.arange(len(texts))
        n_a, n_b = (np.array([len(ids[side]) for ids in both], np.int64) for side in (0, 1))
        a, b = (np.fromiter((i for ids in both for i in ids[side]), np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self._length_a[a]), np.cumsum(self._length_b[b])
        ends = np.concatenate((ends_a, ends_b))
        ends.sort(kind="stable")
        last = np.append(ends[1:] != ends[:-1], True)[:len(ends)]
        shared = ends[~last]  # where both sides end a token
        ends = ends[last]
        doc_of_a, doc_of_b = np.repeat(docs, n_a), np.repeat(docs, n_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        doc = doc_of_a[at_a]
        found, links = np.unique((doc * self.size_a + a[at_a]) * self.size_b + b[at_b], return_counts=True)
        of_doc, pair = np.divmod(found, self.size_a * self.size_b)
        id_a, id_b = np.divmod(pair, self.size_b)
        twins = self.twin[id_a] == id_b

        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        groups = np.bincount(doc_of_a[np.searchsorted(ends_a, shared)], minlength=len(texts))
        text = self._group_texts(a, b, group_a, group_b, n_a + n_b, np.cumsum(groups) - 1)

        def lists(chosen: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
            bounds = np.searchsorted(of_doc[chosen], np.arange(len(texts) + 1))
            return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values[chosen], kind))

        return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(groups, pa.int64()),
                "n_links": pa.array(np.bincount(doc, minlength=len(texts)), pa.int64()),
                "groups": pa.array([hashlib.sha256(t).hexdigest() if digest and t else t.decode() for t in text], pa.string()),
                "twins": lists(twins, id_a, pa.int32()), "twin_links": lists(twins, links, pa.int32()),
                "pairs": lists(~twins, pair, pa.int64()), "pair_links": lists(~twins, links, pa.int32())}

    def _group_texts(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray,
                     tokens: np.ndarray, last_groups: np.ndarray) -> Iterator[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2``."""
        count = int(group_a[-1]) + 1 if len(group_a) else 0
        until_a, until_b = np.searchsorted(group_a, np.arange(count), "right"), np.searchsorted(group_b, np.arange(count))
        codes = np.empty(len(a) + len(b), np.int64)
        marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        marks_a[until_a - 1] = 1
        marks_b[np.append(until_b[1:], len(b))[:count] - 1] = 2
        closing = np.isin(group_b, last_groups) & (marks_b == 2)
        marks_b[closing] = 3
        codes[np.arange(len(a)) + until_b[group_a]] = a + marks_a * self._most
        codes[np.arange(len(b)) + until_a[group_b]] = b + marks_b * self._most
        start = 0
        for end in np.cumsum(tokens).tolist():
            yield b"".join(map(self._numbers.__getitem__, codes[start:end].tolist()))
            start = end


@lru_cache(maxsize=1)
def _aligner(vocabularies: Vocabularies) -> TokenAligner:
    return TokenAligner(vocabularies)


def _stretches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``STRETCH_BYTES`` of text; a longer text is a part of its own."""
    sizes = np.array([size or 0 for size in pc.binary_length(batch["text"]).to_pylist()], np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // STRETCH_BYTES, prepend=0))
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)], strict=True):
        if start < end:
            yield batch.slice(start, end - start)


def _twin_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """In how many documents each id of A is linked with its twin."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch["twins"].flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(used, pa.int32()), "n": pa.array(total[used])})

    # At most one row per id of the vocabulary.
    found = aligned.select("twins").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[found["id"]] = found["n"]
    return counts


def link_tokens(docs: DataFrame, vocabularies: Vocabularies, digest: bool = False,
                common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How the tokens of each row's ``text`` line up, and how usual its links are in all of ``docs``.

    Returns ``doc_id, n_a, n_b, n_groups, n_links``, ``groups`` (ids as ``a1,a2|b1;a3|b2``,
    or the SHA-256 of that with ``digest``), ``count_sum`` (over the links, the number of
    documents that hold the link's pair of ids) and ``n_best`` (links whose pair is in at least as
    many documents as any other pair with the same id of A). Null and empty texts, and
    texts that a tokenizer changes, have no tokens: zeros and empty ``groups``. Repeated rows
    count as documents of their own; other columns of ``docs`` are ignored.

    The counts of the ``common_pairs`` most frequent pairs at most are sent to every task; the
    links of rarer pairs are joined with their counts.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabularies)
        for batch in batches:
            for part in _stretches(batch):
                found = aligner.align(part["text"].to_pylist(), digest)
                yield pa.record_batch({"row": part["row"], "doc_id": part["doc_id"]} | found)

    spark = docs.sparkSession
    size_b = _aligner(vocabularies).size_b
    folder = work_dir(spark, f"token_links/{uuid.uuid4().hex}")
    (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(align, ALIGNED).write.parquet(f"{folder}/aligned"))
    aligned = spark.read.parquet(f"{folder}/aligned")

    twins = _twin_counts(aligned, _aligner(vocabularies).size_a)
    aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    best = twins.copy()
    highest = pairs.groupBy(F.floor(F.col("pair") / size_b).alias("id")).agg(F.max("n").alias("n")).toPandas()
    best[highest["id"]] = np.maximum(best[highest["id"]], highest["n"])

    # Pairs at least this frequent are few enough; one row per power of two is read to find out.
    least, room = 1, common_pairs
    for level, n in pairs.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect():
        room -= n
        if room < 0:
            least = 2 ** (level + 1)
            break
    common = pairs.where(F.col("n") >= least).orderBy("pair").toPandas()
    known, counts = common["pair"].to_numpy(np.int64), common["n"].to_numpy(np.int64)

    @F.arrow_udf("struct<n_best long, count_sum long, rare array<long>, rare_links array<int>>")
    def usual(ids: pa.Array, id_links: pa.Array, keys: pa.Array, key_links: pa.Array) -> pa.Array:
        count = len(ids)

        def total(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
            sums = np.zeros(count, np.int64)
            np.add.at(sums, rows, values)
            return sums

        row_of_id, row_of_key = (np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy())) for lists in (ids, keys))
        ids, id_links = ids.flatten().to_numpy(), id_links.flatten().to_numpy().astype(np.int64)
        keys, key_links = keys.flatten().to_numpy(), key_links.flatten().to_numpy().astype(np.int64)
        at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
        is_known = known[at] == keys if len(known) else np.zeros(len(keys), bool)
        n = counts[at[is_known]]
        rows, links = row_of_key[is_known], key_links[is_known]
        n_best = total(row_of_id, id_links * (twins[ids] == best[ids])) + total(rows, links * (n == best[keys[is_known] // size_b]))
        rare = ~is_known
        bounds = pa.array(np.searchsorted(row_of_key[rare], np.arange(count + 1)), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(n_best), pa.array(total(row_of_id, id_links * twins[ids]) + total(rows, links * n)),
             pa.ListArray.from_arrays(bounds, pa.array(keys[rare])),
             pa.ListArray.from_arrays(bounds, pa.array(key_links[rare], pa.int32()))],
            ["n_best", "count_sum", "rare", "rare_links"])

    shown = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    result = aligned.select("row", *shown, usual("twins", "twin_links", "pairs", "pair_links").alias("usual"))
    if least == 1:  # no pair is rarer
        return result.select(*shown, "usual.n_best", "usual.count_sum")
    result.write.parquet(f"{folder}/usual")
    result = spark.read.parquet(f"{folder}/usual")
    highest = F.broadcast(spark.createDataFrame(list(enumerate(best.tolist())), "id int, best long"))  # as long as the vocabulary
    rare = (result.select("row", F.explode(F.arrays_zip("usual.rare", "usual.rare_links")).alias("link"))
            .select("row", F.col("link.rare").alias("pair"), F.col("link.rare_links").alias("links"))
            .join(pairs.where(F.col("n") < least), "pair")
            .join(highest, F.floor(F.col("pair") / size_b) == F.col("id"))
            .groupBy("row").agg(F.sum(F.when(F.col("n") == F.col("best"), F.col("links")).otherwise(0)).alias("more_best"),
                                F.sum(F.col("links") * F.col("n")).alias("more_sum")))
    return result.join(rare, "row", "left").select(
        *shown, (F.col("usual.n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("usual.count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))
