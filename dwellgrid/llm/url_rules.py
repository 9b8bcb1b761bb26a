"""URL allow and block rules, all matched at once by a bit-parallel automaton.

Rules are compiled to glob patterns over a canonical URL (lower-case host and
path).  Every character of every pattern is one bit; the bits of all patterns
are packed into 64-bit words.  Reading a byte shifts all states by one and masks
them with the states that the byte may enter (Shift-And); wildcards are states
that keep themselves alive.  Many URLs are advanced together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.llm.hashing import byte_slices

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class GlobAutomaton:
    """Finds the first of several glob patterns that matches a whole string.

    ``*`` stands for any run of characters without a slash, ``**`` for any run,
    ``?`` for one character.  A backslash takes the next character literally.
    """

    def __init__(self, patterns: list[str]):
        enter: list[np.ndarray] = []
        stay: list[np.ndarray] = []
        starts, ends = [], []
        follow = np.zeros(256, dtype=bool)
        follow[0x80:0xC0] = True  # bytes inside a UTF-8 character
        for pattern in patterns:
            starts.append(len(enter))
            enter.append(np.zeros(256, dtype=bool))
            stay.append(np.zeros(256, dtype=bool))
            at = 0
            while at < len(pattern):
                if pattern[at] == "*":
                    deep = pattern[at:at + 2] == "**"
                    stay[-1] = stay[-1] | (np.arange(256) != 0x2F) | deep
                    at += 1 + deep
                    continue
                if pattern[at] == "?":
                    enter.append(~follow)
                    stay.append(follow.copy())
                else:
                    at += pattern[at] == "\\"
                    for byte in pattern[at].encode():
                        enter.append(np.arange(256) == byte)
                        stay.append(np.zeros(256, dtype=bool))
                at += 1
            ends.append(len(enter) - 1)
        self.width = -(-max(1, len(enter)) // 64)
        self.enter, self.stay = self._packed(enter), self._packed(stay)
        self.start, self.accept = (self._bits(x) for x in (starts, ends))
        self.endless = self._bits([k for k in ends if stay[k].all()])
        self.pattern = np.full(self.width * 64, -1, dtype=np.int64)
        self.pattern[ends] = np.arange(len(patterns))

    def _bits(self, places: list[int]) -> np.ndarray:
        out = np.zeros(self.width, dtype=np.uint64)
        for k in places:
            out[k // 64] |= np.uint64(1 << (k % 64))
        return out

    def _packed(self, masks: list[np.ndarray]) -> np.ndarray:
        """For each byte value the words of the states whose mask holds it."""
        table = np.zeros((256, self.width * 64), dtype=bool)
        for k, mask in enumerate(masks):
            table[:, k] = mask
        return np.packbits(table, axis=1, bitorder="little").view(np.uint64)

    def first_match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each string data[offsets[i]:offsets[i + 1]] the first matching pattern, or -1."""
        sizes = np.diff(offsets)
        states = np.tile(self.start, (len(sizes), 1))
        live, step = np.flatnonzero(sizes > 0), 0
        while len(live):
            byte, now = data[offsets[live] + step], states[live]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            now = (shifted & self.enter[byte]) | (now & self.stay[byte])
            states[live] = now
            step += 1
            # Strings end, lose all states, or keep only states that match whatever follows.
            live = live[(sizes[live] > step) & (now & ~self.endless).any(axis=1)]
        found = states & self.accept
        word = (found != 0).argmax(axis=1)
        bits = found[np.arange(len(found)), word]
        low = np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1)).astype(np.int64)
        return np.where(bits != 0, self.pattern[np.minimum(word * 64 + low, self.width * 64 - 1)], -1)


def _glob(text: str) -> str:
    return "".join("\\" + c if c in "*?\\" else c for c in text)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: list[UrlRule], otherwise: str = "allow") -> DataFrame:
    """All columns of ``pages`` with host, path, rule and verdict.

    The longest fitting rule decides; of equally long ones the first given.
    Where none fits, rule is null and the verdict ``otherwise``.  A null URL, or
    one without ``://``, has an empty host and path and fits no rule.  Columns of
    ``pages`` with the names of the new ones are replaced.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    patterns = [p for r in ranked for p in (f"{_glob(r.name)}**", f"*.{_glob(r.name)}**")]

    @F.arrow_udf("int")
    def fitting(urls: pa.Array) -> pa.Array:
        automaton = GlobAutomaton(patterns)
        found = [automaton.first_match(*part) for part in byte_slices(urls)]
        best = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
        return pa.array(np.where(best < 0, -1, best // 2).astype(np.int32))

    host, path = host_and_path(F.col("url"))
    names = F.array(*[F.lit(r.name) for r in ranked]) if ranked else F.array().cast("array<string>")
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked]) if ranked else F.array().cast("array<string>")
    own = {"host", "path", "rule", "verdict"}
    kept = pages.select([c for c in pages.columns if c.lower() not in own])
    fit = fitting(F.concat("host", "path"))
    return (kept.withColumn("host", host).withColumn("path", path).withColumn("_fit", fit)
            .withColumn("rule", F.when(F.col("_fit") >= 0, F.get(names, F.col("_fit"))))
            .withColumn("verdict", F.coalesce(F.when(F.col("_fit") >= 0, F.get(verdicts, F.col("_fit"))), F.lit(otherwise)))
            .drop("_fit"))
