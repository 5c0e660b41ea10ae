"""Allow and block rules for web addresses, all matched at once by one bit-parallel automaton.

Rules are globs over ``host + path``: ``*`` stands for any run without ``/``,
``**`` for any run at all. Every literal byte of every glob has a bit in a few
64-bit words. A byte of an address then moves all globs on by one shift and two
masks (Shift-And), for all addresses of a batch together.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.llm.word_spans import text_buffer

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class SiteRule:
    """A verdict for ``site``, a host and the start of a path, on that host and all its subdomains."""

    site: str
    verdict: str

    def globs(self) -> list[str]:
        return [f"{self.site}**", f"*.{self.site}**"]


class GlobAutomaton:
    """All ``globs`` as one automaton over bytes."""

    def __init__(self, globs: Sequence[str]) -> None:
        parts = [re.findall(rb"\*\*|\*|[^*]", glob.encode(), re.DOTALL) for glob in globs]
        sizes = [1 + sum(not part.startswith(b"*") for part in own) for own in parts]
        words = -(-max(sum(sizes), 1) // 64)
        step, loop = np.zeros((256, words * 64), bool), np.zeros((256, words * 64), bool)
        start, self._ends = np.zeros(words * 64, bool), []
        not_slash = np.arange(256) != ord("/")
        bit = 0
        for own in parts:
            start[bit] = True
            for part in own:
                if part.startswith(b"*"):
                    loop[:, bit] |= True if part == b"**" else not_slash
                else:
                    bit += 1
                    step[part[0], bit] = True
            self._ends.append(bit)
            bit += 1
        self._step, self._loop, self._start = (self._packed(bits) for bits in (step, loop, start[None]))

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=1, bitorder="little").view("<u8")

    def matches(self, texts: pa.Array) -> np.ndarray:
        """For every text and glob, whether the glob matches the whole text."""
        data, offsets = text_buffer(texts)
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = offsets[:-1][order], sizes[order]
        state = np.repeat(self._start, len(order), axis=0)
        for at in range(int(sizes.max(initial=0))):
            running = int(np.searchsorted(-sizes, -at))
            now, byte = state[:running], data[starts[:running] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:running] = (moved & self._step[byte]) | (now & self._loop[byte])
        out = np.zeros((len(order), len(self._ends)), bool)
        for glob, bit in enumerate(self._ends):
            out[order, glob] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
        return out


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty if there is no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[SiteRule], unwanted: Sequence[str] = (), page_id: str = "page_id",
               url: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    The longest rule that fits decides, the first of equally long ones. Where
    none fits, ``rule`` is null, and an address is blocked if it has no host or
    matches one of the globs ``unwanted``. Null addresses have no host.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.site.encode()))
    automaton = GlobAutomaton([glob for rule in ranked for glob in rule.globs()] + list(unwanted))

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judge(addresses: pa.Array) -> pa.Array:
        found = automaton.matches(addresses)
        fits = found[:, :2 * len(ranked)].reshape(len(found), -1, 2).any(axis=2)
        fits = np.column_stack([fits, found[:, 2 * len(ranked):].any(axis=1), np.ones(len(found), bool)])
        choice = pa.array(fits.argmax(axis=1))
        sites = pa.array([rule.site for rule in ranked] + [None, None], pa.string())
        verdicts = pa.array([rule.verdict for rule in ranked] + [BLOCK, ALLOW])
        return pa.StructArray.from_arrays([sites.take(choice), verdicts.take(choice)], ["rule", "verdict"])

    parts = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = parts.withColumn("judged", judge(F.concat("host", "path")))
    no_host = F.col("judged.rule").isNull() & (F.col("host") == "")
    return judged.select("page_id", "host", "path", F.col("judged.rule").alias("rule"),
                         F.when(no_host, BLOCK).otherwise(F.col("judged.verdict")).alias("verdict"))
