"""The documents that best match each item of a list by their words, exactly ranked.

A word of a document scores more the more often it stands there, the shorter the
document and the fewer documents hold it (BM25 in whole numbers).  A document's
score for an item is then an inner product: how often the item has each word,
times what the word scores in the document.

Documents become sparse vectors over the items' words, packed into ball trees of a
few thousand documents where they lie.  Each tree gives up the subtrees whose
centroid and radius rule out a place among the best, and scores the others exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dwellgrid.llm.ball_tree import BallTree, Best, SparseRows
from dwellgrid.llm.hashing import byte_slices, word_hashes
from dwellgrid.llm.tables import saved

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def counted_words(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text its number of words, and which places of a sorted ``vocabulary`` (hashes) it has how often."""
    for data, offsets in byte_slices(texts):
        words, first = word_hashes(data, offsets, _BETWEEN)
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        known = vocabulary[at] == words
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        cells, times = np.unique(text[known] * len(vocabulary) + at[known], return_counts=True)
        ends = np.searchsorted(cells, np.arange(1, len(first)) * len(vocabulary))
        for n, a, b in zip(np.diff(first).tolist(), [0, *ends.tolist()], ends.tolist()):
            yield n, cells[a:b] % len(vocabulary), times[a:b]


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n_words, and the words of the vocabulary with their counts, for each text with words.  Saved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, words, times = zip(*counted_words(batch.column(1), vocabulary))
            ends = pa.array(np.cumsum([0, *map(len, words)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x).astype(np.int32))) for x in (words, times))],
                ["doc_id", "n_words", "words", "times"])

    return saved(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
                 .mapInArrow(run, "doc_id long, n_words long, words array<int>, times array<int>").where("n_words > 0"),
                 "word-counts")


@dataclass(frozen=True)
class Corpus:
    """What scores depend on besides the document: its number of documents and words, and each word's weight."""

    documents: int
    words: int
    weights: np.ndarray

    def scores(self, sizes: list[int], counts: np.ndarray, words: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each word scores in its document; ``counts`` are the numbers of different words per document."""
        length = np.array([25 + 75 * n * self.documents // self.words for n in sizes], np.int64)
        times = times.astype(np.int64)
        return self.weights[words] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, counts)))


def corpus_of(counts: DataFrame, width: int) -> Corpus:
    documents, words = counts.agg(F.count("*"), F.sum("n_words")).first()
    holding = np.zeros(width, np.int64)
    found = counts.select(F.explode("words").alias("word")).groupBy("word").count().toArrow()
    holding[found["word"].to_numpy()] = found["count"].to_numpy()
    return Corpus(documents, words or 1, np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64))


def _searched(counts: DataFrame, corpus: Corpus, queries: SparseRows, k: int, tree_rows: int) -> DataFrame:
    """The k best documents of each part of ``counts`` for each query: query, doc_id, score."""
    width = len(corpus.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in range(len(queries))]
        for batch in batches:
            for first in range(0, batch.num_rows, tree_rows):
                part = batch.slice(first, tree_rows)
                words, times = (part.column(c).flatten().to_numpy() for c in (2, 3))
                starts = part.column(2).offsets.to_numpy().astype(np.int64)
                values = corpus.scores(part.column(1).to_pylist(), np.diff(starts), words, times)
                tree = BallTree(part.column(0).to_numpy(), SparseRows(starts - starts[0], words, values), queries, width)
                for query, found in enumerate(best):
                    tree.search(query, found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best])),
             *(pa.array(np.concatenate([getattr(b, c) for b in best])) for c in ("ids", "scores"))], ["query", "doc_id", "score"])

    # Documents without any of the words score 0 everywhere.
    return counts.where(F.size("words") > 0).mapInArrow(run, "query long, doc_id long, score long")


def _blocks(items: DataFrame, size: int) -> Iterator[pa.Table]:
    """Items in blocks of ``size``, which pass through the driver one at a time."""
    rows = []
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        rows.append(row.asDict())
        if len(rows) == size:
            yield pa.Table.from_pylist(rows)
            rows = []
    if rows:
        yield pa.Table.from_pylist(rows)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, items_at_once: int = 4096, tree_rows: int = 4096) -> DataFrame:
    """The k documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Equal scores rank by
    smaller doc_id.  Null texts have no words.  Documents without an id take no
    part, repeated ones take part each time, and so do repeated items.  Words
    are compared by 64-bit hashes.
    """
    found = docs.sparkSession.createDataFrame([], items.select("item_id").schema.add("rank", "integer").add(
        "doc_id", "long").add("score", "long"))
    for block in _blocks(items, items_at_once):
        texts = block["text"].combine_chunks()
        vocabulary = np.unique(np.concatenate([word_hashes(*x, _BETWEEN)[0] for x in byte_slices(texts)]))
        if not len(vocabulary):
            continue
        asked = [(item, words, times) for item, (_, words, times) in zip(
            block["item_id"].to_pylist(), counted_words(texts, vocabulary)) if len(words)]
        queries = SparseRows(np.cumsum([0, *(len(w) for _, w, _ in asked)]), *(
            np.concatenate([x[side] for x in asked]) for side in (1, 2)))
        counts = word_counts(docs, vocabulary)
        best = _searched(counts, corpus_of(counts, len(vocabulary)), queries, k, tree_rows)
        names = docs.sparkSession.createDataFrame([(q, x[0]) for q, x in enumerate(asked)], items.select(
            F.lit(0).cast("long").alias("query"), "item_id").schema)
        # First in 64 parts for each item, so that no task gets the finds of all others.
        for key in (["query", F.pmod("doc_id", F.lit(64))], ["query"]):
            order = Window.partitionBy(*key).orderBy(F.desc("score"), "doc_id")
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = found.unionByName(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return found
