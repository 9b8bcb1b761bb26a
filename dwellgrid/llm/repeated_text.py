"""Exact removal of long strings that occur more than once in a corpus.

A string of ``LENGTH`` bytes is repeated if it starts anywhere else too, in the
same text or another.  Comparing all strings would mean one row for each byte of
the corpus, so they are bundled:

1. Each string has an anchor, the 32 bytes in it with the smallest hash.  Equal
   strings have equal anchors, and neighbouring strings mostly share theirs.
   Neighbours with one anchor form a family; its context is all bytes they cover.
2. Families whose anchor occurs once hold no repeated string.  Families whose
   whole context occurs twice hold nothing else.
3. For the other anchors, one family of each context is taken apart into its
   strings, whose hashes are counted.

Every family contains its anchor, so its repeated strings cover one range, given
by the first and the last of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dwellgrid.llm.hashing import RangeHashes, byte_slices
from dwellgrid.llm.tables import saved

LENGTH = 200
ANCHOR = 32


def families(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each family its text, first and last string, anchor and context hash (places within the text)."""
    sizes = np.diff(offsets)
    strings = np.maximum(0, sizes - LENGTH + 1)
    if not strings.any():
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    hashes = RangeHashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    anchors = hashes.between(at, at + ANCHOR)
    # High bits of the hash, then the place, so that of equal anchors the first wins.
    least = (anchors >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    width, span = LENGTH - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    text = np.repeat(np.arange(len(sizes)), strings)
    start = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings, strings) + offsets[text]
    anchor = (least[start] & np.uint64(2**32 - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    last = np.concatenate([first[1:] - 1, [len(text) - 1]])
    text, low, high, anchor = text[first], start[first], start[last], anchor[first]
    context = hashes.between(low, high + LENGTH) + (high - low).astype(np.uint64)
    return text, low - offsets[text], high - offsets[text], anchors[anchor].view(np.int64), context.view(np.int64)


def _families(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column(0), 0
            for data, offsets in byte_slices(batch.column(1)):
                text, *rest = families(data, offsets)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(text + done)), *map(pa.array, rest)],
                                                 ["id", "low", "high", "anchor", "context"])
                done += len(offsets) - 1

    return docs.select("id", "text").mapInArrow(run, "id long, low long, high long, anchor long, context long")


def _strings(parts: DataFrame) -> DataFrame:
    """One row per string of the ranges in ``parts`` (id, text, ranges of low and high).

    ``place`` is 256 times the string's start plus its distance from the start of its family.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, text, ranges in zip(*(batch.column(k).to_pylist() for k in range(3))):
                hashes = RangeHashes(np.frombuffer(text.encode(), dtype=np.uint8))
                low = np.concatenate([np.arange(r["low"], r["high"] + 1) for r in ranges])
                inside = np.concatenate([np.arange(r["high"] - r["low"] + 1) for r in ranges])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(low), id_)), pa.array(256 * low + inside),
                     pa.array(hashes.between(low, low + LENGTH).view(np.int64))], ["id", "place", "string"])

    return parts.select("id", "text", "ranges").mapInArrow(run, "id long, place long, string long")


def _cut(text: bytes, ranges: list[dict]) -> tuple[int, int, str]:
    """Bytes removed, number of removed runs, and hash of what is left."""
    removed, runs, at, left = 0, 0, 0, hashlib.sha256()
    for r in sorted(ranges, key=lambda r: r["low"]):
        if r["low"] > at or not runs:
            left.update(text[at:r["low"]])
            runs, at = runs + 1, r["low"]
        removed += max(0, r["high"] - at)
        at = max(at, r["high"])
    left.update(text[at:])
    return removed, runs, left.hexdigest()


def _results(parts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() for t in batch.column(1).to_pylist()]
            cuts = [_cut(t, r or []) for t, r in zip(texts, batch.column(2).to_pylist())]
            removed, runs, left = zip(*cuts) if cuts else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(left, pa.string())], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return parts.select("id", "text", "ranges").mapInArrow(
        run, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (removed runs) and kept_sha256 (hash of the rest).

    Texts count as UTF-8 bytes; strings never cross texts and are judged on the
    input.  Null texts are empty.  Documents need distinct ids that are not null;
    other rows, and other columns, are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    every = _families(texts)
    twice = saved(every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    likely = saved(every.join(twice, "anchor", "left_semi"), "likely-families")

    contexts = saved(likely.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(F.struct("id", "low", "high")).alias("one")),
                     "contexts")
    mixed = contexts.groupBy("anchor").agg(F.count("*").alias("m")).where("m > 1").select("anchor")
    apart = contexts.join(mixed, "anchor", "left_semi").select("one.*")
    ranges = F.collect_list(F.struct("low", "high")).alias("ranges")
    strings = _strings(texts.join(apart.groupBy("id").agg(ranges), "id"))
    # Nearly all strings differ, so counting first and joining back would move them three times.
    edges = (strings.withColumn("n", F.count("*").over(Window.partitionBy("string"))).where("n > 1")
             .select("id", F.expr("place div 256").alias("low"), F.expr("place div 256 - place % 256").alias("family"))
             .groupBy("id", "family").agg(F.min("low").alias("low"), (F.max("low") + LENGTH).alias("high")).select("id", "low", "high"))
    whole = (likely.join(contexts.where("n > 1").select("anchor", "context"), ["anchor", "context"], "left_semi")
             .select("id", "low", (F.col("high") + LENGTH).alias("high")))
    # In one plan with the strings, so that the texts dealt by id are used again.
    found = whole.unionByName(edges).groupBy("id").agg(ranges)
    return _results(texts.join(found, "id", "left")).withColumnRenamed("id", "doc_id")
