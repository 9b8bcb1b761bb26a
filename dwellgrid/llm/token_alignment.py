"""How two tokenizers cut the same text: aligned groups of tokens, and which ids stand for which.

Tokenizer A is a byte-level model of the ``tokenizers`` library, B a ``sentencepiece``
model; B puts a space before a text, so A gets one too.  Where a token of A and one
of B end at the same byte, a group ends.  Tokens whose byte ranges overlap are linked.

Most groups hold one token of each side.  These cover the same bytes, so the id of A
tells the id of B, and they are counted in vectors as long as A's vocabulary.  Only
the links of all other groups are counted as pairs of ids.

Neither tokenizer has a token with a space after another character, so no token
crosses the end of a word.  Each distinct part between such ends is encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.llm.byte_pairs import WHITE_SPACE, ByteLevelCoder
from dwellgrid.llm.tables import saved

MARK = "▁"  # how pieces write a space
_CUT = re.compile(f"(?<=[^{WHITE_SPACE}{MARK}]) ")

LOST = -2**31


def piece_bytes(pieces) -> list[bytes]:
    """The bytes of each piece id; unknown, begin and end marks have none."""
    out = []
    for k in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(k)
        if pieces.is_byte(k):
            out.append(bytes([int(piece[3:5], 16)]))
        else:
            out.append(b"" if pieces.is_control(k) or pieces.is_unknown(k) else piece.replace(MARK, " ").encode())
    return out


def same_bytes(a_raw: list[bytes], b_raw: list[bytes]) -> np.ndarray:
    """For each id of A the id of B with the same bytes, or -1; written pieces follow byte pieces in a model and win."""
    ids = {raw: k for k, raw in enumerate(b_raw) if raw}
    return np.array([ids.get(raw, -1) for raw in a_raw], np.int64)


class Aligner:
    """Aligns texts with one pair of models."""

    def __init__(self, a_model: str, b_model: bytes, remember: int = 300_000):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = ByteLevelCoder(a_model), SentencePieceProcessor(model_proto=b_model)
        self.raw = self.a.raw, piece_bytes(self.b)
        if any(_CUT.search(raw.decode("utf-8", "replace")) for side in self.raw for raw in side):
            raise ValueError("a token holds a space after another character")
        self.lengths = tuple(np.array([len(r) for r in raw], np.int64) for raw in self.raw)
        self.same = same_bytes(*self.raw)
        self.space = [self.b.piece_to_id(MARK)]
        self.remember = remember
        self.known: dict[str, bytes] = {}  # ids of A, then those of B as -1 - id; LOST where a side changes the part

    def _learn(self, parts: list[str]) -> None:
        ours = [c.ids for c in self.a.library.encode_batch_fast([" " + p for p in parts], add_special_tokens=False)]
        # An empty part is the space at the end of a text; for it the library gives nothing.
        theirs = [b or self.space for b in self.b.encode(parts, num_threads=1)]
        raw = [b" " + p.encode() for p in parts]
        packed = []
        for codes, side in zip((ours, theirs), self.raw):
            ids = np.fromiter(chain.from_iterable(codes), np.int32)
            if b"".join(map(side.__getitem__, ids.tolist())) != b"".join(raw):
                if len(parts) > 1:
                    for part in parts:
                        self._learn([part])
                else:
                    self.known[parts[0]] = np.array([LOST], np.int32).tobytes()
                return
            ends = [4 * n for n in accumulate(map(len, codes), initial=0)]
            ids = (ids if side is self.raw[0] else ~ids).tobytes()
            packed.append([ids[a:b] for a, b in zip(ends, ends[1:])])
        self.known.update((part, a + b) for part, a, b in zip(parts, *packed))

    def align(self, texts: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """For either side the ids of all texts together, and where each text's begin and end.

        A text has none where a side does not keep its bytes.
        """
        if len(self.known) > self.remember:
            self.known.clear()
        cut = [_CUT.split(t) if t else [] for t in texts]
        parts = set().union(*cut)
        new = [p for p in parts if p not in self.known]
        for first in range(0, len(new), 1_000):
            self._learn(new[first:first + 1_000])
        codes = [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32) for p in cut]
        for long in (p for p in parts if len(p) > 64):
            del self.known[long]
        codes = [c if c.min(initial=0) != LOST else c[:0] for c in codes]
        both = np.concatenate([np.zeros(0, np.int32), *codes])
        text_ends = np.cumsum([0, *map(len, codes)])
        a_bounds = np.concatenate([[0], np.cumsum(both >= 0)])[text_ends]
        return (both[both >= 0], a_bounds), (~both[both < 0], text_ends - a_bounds)


def align_documents(docs: DataFrame, a_model: str, b_model: bytes) -> DataFrame:
    """Per row of ``docs`` its doc_id, a_ids and b_ids.  The table is saved.

    ``row`` is a number of its own for each row, as ids can be null or repeated.
    Null and empty texts have no tokens, nor have texts that a tokenizer does not
    give back byte for byte, such as ones with the mark U+2581.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_model, b_model)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                lists = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                         for ids, bounds in aligner.align([t or "" for t in part.column(2).to_pylist()])]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *lists], ["row", "doc_id", "a_ids", "b_ids"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return saved(rows.mapInArrow(run, "row long, doc_id long, a_ids array<int>, b_ids array<int>"), "alignments")


def token_slices(batches: Iterator[pa.RecordBatch], tokens: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The rows of alignments, at most ``tokens`` tokens of A at a time; a longer document comes alone."""
    for batch in batches:
        offsets, first = batch.column(2).offsets.to_numpy(), 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + tokens, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


@dataclass(frozen=True)
class BatchLinks:
    """The links of a batch: ids of both sides, the batch row, and whether the link is a group of its own."""

    a: np.ndarray
    b: np.ndarray
    row: np.ndarray
    alone: np.ndarray


def batch_links(batch: pa.RecordBatch, lengths: tuple[np.ndarray, np.ndarray], same: np.ndarray) -> BatchLinks:
    """All links of a batch of alignments.

    The ends of both sides' tokens cut a text into stretches.  Each lies in one
    token of either side, and each two tokens that overlap share exactly one.
    """
    a, b = (batch.column(k).flatten().to_numpy() for k in (2, 3))
    a_end, b_end = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
    ends = np.union1d(a_end, b_end)
    i, j = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
    row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column(2).offsets.to_numpy()))[i]
    whole = (a_end[i] == b_end[j]) & (a_end[i] - lengths[0][a[i]] == b_end[j] - lengths[1][b[j]])
    return BatchLinks(a[i], b[j], row, whole & (same[a[i]] == b[j]))


def count_links(alignments: DataFrame, a_model: str, b_model: bytes) -> DataFrame:
    """How often each two ids are linked: a_id, b_id, n, and best where no id of A has more links with b_id.  Saved."""
    lengths, same = _tables(a_model, b_model)
    pairs_at_once = 1 << 20

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone, pairs, waiting = np.zeros(len(same), np.int64), [], 0

        def summed() -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate(pairs), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["pair", "n"])

        for batch in token_slices(batches):
            links = batch_links(batch, lengths, same)
            alone += np.bincount(links.a[links.alone], minlength=len(same))
            pairs.append((links.a.astype(np.int64) << 32 | links.b)[~links.alone])
            waiting += len(pairs[-1])
            if waiting > pairs_at_once:
                yield summed()
                pairs, waiting = [], 0
        if pairs:
            yield summed()
        used = np.flatnonzero(alone)
        yield pa.RecordBatch.from_arrays([pa.array(used << 32 | same[used]), pa.array(alone[used])], ["pair", "n"])

    counts = alignments.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    links = saved(counts.select(F.shiftright("pair", 32).cast("int").alias("a_id"),
                                F.col("pair").bitwiseAND(F.lit(2**32 - 1)).cast("int").alias("b_id"), "n"), "link-counts")
    most = links.groupBy("b_id").agg(F.max("n").alias("most"))
    return saved(links.join(most, "b_id").select("a_id", "b_id", "n", (F.col("n") == F.col("most")).alias("best")), "links")


@lru_cache(maxsize=1)
def _tables(a_model: str, b_model: bytes) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """The byte length of each token of either side, and the same-bytes ids."""
    aligner = Aligner(a_model, b_model)
    return aligner.lengths, aligner.same


def score_documents(alignments: DataFrame, links: DataFrame, a_model: str, b_model: bytes, frequent: int = 1 << 17) -> DataFrame:
    """Per row of ``alignments`` how usual its links are: n_links, n_best and count_sum, with row and doc_id.

    ``n_best`` counts the links whose pair is the best of its B id, ``count_sum``
    adds up how often each link's pair is linked in ``links``.  Pairs with more
    than one in ``frequent`` of all links are fewer than ``frequent``; every task
    gets them.  Links of rarer pairs meet their counts in a join, where no pair
    has many rows.
    """
    lengths, same = _tables(a_model, b_model)
    total = links.agg(F.sum("n")).first()[0] or 0
    usual = links.where(F.col("n") * frequent > total).toArrow()
    codes = usual["a_id"].to_numpy().astype(np.int64) << 32 | usual["b_id"].to_numpy()
    order = np.argsort(codes)
    codes, counts, best = codes[order], usual["n"].to_numpy()[order], usual["best"].to_numpy()[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in token_slices(batches):
            found, n = batch_links(batch, lengths, same), batch.num_rows
            pair = found.a.astype(np.int64) << 32 | found.b
            at = np.minimum(np.searchsorted(codes, pair), max(0, len(codes) - 1))
            hit = codes[at] == pair if len(codes) else np.zeros(len(pair), bool)
            sums = np.zeros(n, np.int64)
            np.add.at(sums, found.row[hit], counts[at[hit]])
            ends = np.concatenate([[0], np.cumsum(np.bincount(found.row[~hit], minlength=n))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.bincount(found.row, minlength=n)),
                 pa.array(np.bincount(found.row[hit][best[at[hit]]], minlength=n)), pa.array(sums),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(pair[~hit]))],
                ["row", "doc_id", "n_links", "n_best", "count_sum", "rare"])

    scored = saved(alignments.mapInArrow(
        run, "row long, doc_id long, n_links long, n_best long, count_sum long, rare array<long>"), "usual-links")
    pairs = links.select((F.shiftleft(F.col("a_id").cast("long"), 32).bitwiseOR(F.col("b_id"))).alias("pair"), "n", "best")
    rare = (scored.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
            .join(pairs, "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"),
                                                    F.sum(F.col("times") * F.col("n")).alias("more")))
    return scored.join(rare, "row", "left").select(
        "row", "doc_id", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))


def written_groups(alignments: DataFrame, a_model: str, b_model: bytes) -> DataFrame:
    """Per row n_a, n_b, n_groups and its groups as text, ``a1,a2|b1;a3|b2,b3`` ('' without tokens)."""
    lengths, same = _tables(a_model, b_model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [[f"{k}{mark}" for k in range(max(map(len, lengths)))] for mark in (",", "|", ";")]
        for batch in token_slices(batches):
            ids = [batch.column(k).flatten().to_numpy() for k in (2, 3)]
            n_a, n_b = (np.diff(batch.column(k).offsets.to_numpy()).astype(np.int64) for k in (2, 3))
            # Both sides of a text cover the same bytes, so no group reaches into the next text.
            ends = [np.cumsum(length[x]) for length, x in zip(lengths, ids)]
            group_ends = np.intersect1d(*ends, assume_unique=True)
            # In the order of writing: group by group, A before B; the last token of a side closes it.
            group = [np.searchsorted(group_ends, e) for e in ends]
            order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
            marks = np.concatenate([np.where(np.isin(e, group_ends), mark, 0) for e, mark in zip(ends, (1, 2))])[order]
            written = [names[m][k] for m, k in zip(marks.tolist(), np.concatenate(ids)[order].tolist())]
            bounds = np.cumsum([0, *(n_a + n_b)]).tolist()
            n_groups = np.diff(np.cumsum([0, *(marks == 2)])[bounds])
            texts = ["".join(written[a:b])[:-1] for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_a, n_b, n_groups)), pa.array(texts, pa.string())],
                                             ["row", "n_a", "n_b", "n_groups", "groups"])

    return alignments.mapInArrow(run, "row long, n_a long, n_b long, n_groups long, groups string")
