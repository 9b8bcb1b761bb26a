"""Exact top-k inner products over a bit-sliced index.

Vectors are quantised to integers.  An index block holds, for each attribute, one
bitmap per bit (a slice), the lowest ``cut`` bits left out.  For a query the
slices are added up with bitmap arithmetic, weighted by the query's own bits,
which gives a sum for all rows of the block at once, itself in slices.  Going
through the slices of the sum from the most significant one downward finds its
k-th largest value.  Rows within the known error of that value are the boundary
rows; only their exact products are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dwellgrid.llm.tables import saved

ONES = np.uint64(2**64 - 1)


class SlicedBlock:
    """Bit slices of one block of integer vectors."""

    def __init__(self, values: np.ndarray, cut: int = 3):
        rows, self.dims = values.shape
        self.values, self.cut, self.rows = values, cut, rows
        self.low = values.min(axis=0)
        coarse = ((values - self.low) >> cut).astype(np.uint64)
        self.bits = max(1, int(coarse.max(initial=0)).bit_length())
        self.words = -(-rows // 64)
        self.slices = np.stack([[self.bitmap((coarse[:, d] >> np.uint64(b)) & np.uint64(1)) for b in range(self.bits)]
                                for d in range(self.dims)])

    def bitmap(self, flags: np.ndarray) -> np.ndarray:
        padded = np.zeros(self.words * 64, dtype=bool)
        padded[:self.rows] = flags
        return np.packbits(padded, bitorder="little").view(np.uint64)

    def sums(self, queries: np.ndarray) -> list[np.ndarray]:
        """Slices (queries x words) of sum |q| * t, where t is the slice value, complemented if q < 0."""
        size, total = np.abs(queries), []
        flip = np.where(queries < 0, ONES, np.uint64(0))
        most = int(size.sum(axis=1).max(initial=0)) * (2**self.bits - 1)
        for j in reversed(range(int(size.max(initial=0)).bit_length())):
            total.insert(0, np.zeros((len(queries), self.words), dtype=np.uint64))
            limit = max(1, (most >> j).bit_length())
            for d in range(self.dims):
                use = np.where((size[:, d] >> j) & 1, ONES, np.uint64(0))
                if not use.any():
                    continue
                carry = None
                for b in range(limit):
                    if b == len(total):
                        total.append(np.zeros_like(total[0]))
                    if b < self.bits:
                        add = (self.slices[d, b] ^ flip[:, d, None]) & use[:, None]
                        half = total[b] ^ add
                        both = total[b] & add
                        if carry is not None:
                            both |= half & carry
                            half ^= carry
                        total[b], carry = half, both
                    else:
                        total[b], carry = total[b] ^ carry, total[b] & carry
        return total

    def boundary(self, total: list[np.ndarray], k: int, allowed: np.ndarray, slack: np.ndarray) -> np.ndarray:
        """Bitmaps of the rows whose sum is at least the k-th largest less ``slack``."""
        sure, open_ = np.zeros_like(allowed), allowed.copy()
        least = np.zeros(len(allowed), dtype=np.int64)
        for b in reversed(range(len(total))):
            upper = sure | (open_ & total[b])
            enough = np.bitwise_count(upper).sum(axis=1, dtype=np.int64) >= k
            least += enough.astype(np.int64) << b
            sure = np.where(enough[:, None], sure, upper)
            open_ = open_ & np.where(enough[:, None], total[b], ~total[b])
        least = np.maximum(0, least - slack)
        above, same = np.zeros_like(allowed), allowed.copy()
        for b in reversed(range(len(total))):
            one = ((least >> b) & 1).astype(bool)[:, None]
            above |= np.where(one, np.uint64(0), same & total[b])
            same &= np.where(one, total[b], ~total[b])
        return above | same

    def top(self, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
        """For each query its id, and the ids and products of the k best rows with another id."""
        for first in range(0, len(queries), 64):
            some, names = queries[first:first + 64], query_ids[first:first + 64]
            allowed = np.stack([self.bitmap(ids != name) for name in names])
            slack = np.abs(some).sum(axis=1)  # left-out bits move the exact product by less than this many units
            found = self.boundary(self.sums(some), k, allowed, slack)
            flags = np.unpackbits(found.view(np.uint8), axis=1, bitorder="little")
            for q, name, row in zip(some, names, flags):
                rows = np.flatnonzero(row)
                products = self.values[rows] @ q
                best = np.lexsort((ids[rows], -products))[:k]
                yield np.full(len(best), name), ids[rows[best]], products[best]


def quantised(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(scale * x) of each usable vector, shorter ones filled up with zeros, and which ones are usable."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    sizes = np.array([0 if n is None else n for n in pa.compute.list_value_length(vectors).to_pylist()], dtype=np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), int(sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = flat
    usable = np.isfinite(matrix).all(axis=1) & vectors.is_valid().to_numpy(zero_copy_only=False)
    return np.floor(matrix[usable] * scale).astype(np.int64), usable


def _blocks(vectors: DataFrame, rows: int, scale: int) -> DataFrame:
    """Vectors packed into rows of up to ``rows`` vectors each, without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                values, usable = quantised(part.column(1), scale)
                ids = part.column(0).to_numpy(zero_copy_only=False)[usable].astype(np.int64)
                if len(ids):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(ids[0])]), pa.array([values.shape[1]]), pa.array([ids.tobytes()]),
                         pa.array([values.tobytes()])], ["first", "dims", "ids", "vals"])

    return (vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding")
            .mapInArrow(run, "first long, dims long, ids binary, vals binary"))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                 block_rows: int = 16384, query_rows: int = 512) -> DataFrame:
    """The k highest integer inner products of each query: query_id, rank, vec_id, score.

    Both inputs have vec_id and embedding.  Equal scores rank by smaller vec_id;
    a query never finds rows with its own vec_id.  Null vectors, vectors with a
    null or non-finite component and rows without an id take no part; of vectors
    of different lengths the missing components count as zero.
    """
    index = saved(_blocks(vectors, block_rows, scale), "sliced-index")
    asked = saved(_blocks(queries, query_rows, scale), "queries")
    across, down = max(1, asked.count()), max(1, index.count())
    # A grid: each index block meets each query block in one cell, dealt by both.
    left = index.select((F.pmod(F.xxhash64("first"), F.lit(down))).alias("i"), "dims", "ids", "vals",
                        F.explode(F.expr(f"sequence(0L, {across - 1}L)")).alias("j"))
    right = asked.select(F.pmod(F.xxhash64("first"), F.lit(across)).alias("j"), F.col("dims").alias("qdims"),
                         F.col("ids").alias("qids"), F.col("vals").alias("qvals"),
                         F.explode(F.expr(f"sequence(0L, {down - 1}L)")).alias("i"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, ids, vals, qdims, qids, qvals in zip(*(batch.column(c).to_pylist() for c in range(6))):
                width = max(dims, qdims)
                rows, asks = (np.pad(np.frombuffer(v, np.int64).reshape(-1, n), ((0, 0), (0, width - n)))
                              for v, n in ((vals, dims), (qvals, qdims)))
                block = SlicedBlock(rows)
                found = list(block.top(np.frombuffer(ids, np.int64), np.frombuffer(qids, np.int64), asks, k))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["query_id", "vec_id", "score"])

    best = (left.join(right, ["i", "j"]).select("dims", "ids", "vals", "qdims", "qids", "qvals")
            .mapInArrow(run, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
