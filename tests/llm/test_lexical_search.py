"""Ranked documents against scoring every document for every item, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from dwellgrid.llm.ball_tree import BallTree, Best, SparseRows
from dwellgrid.llm.lexical_search import best_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def all_scores(docs, items, k):
    counted = [(i, Counter(words(t))) for i, t in docs if i is not None]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n_docs, n_words = len(counted), sum(n for *_, n in counted)
    holding = Counter(w for _, c, _ in counted for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in counted:
            m = 25 + 75 * n * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in words(text))
            scores += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("at_once, tree_rows", [(4096, 4096), (7, 50)])
def test_ranks_equal_scoring_all_documents(spark, at_once, tree_rows):
    rng = random.Random(6)
    known = ["The", "the", "cat", "Éa", "éa", "中文", "x1", "a-b", "over", "MOON", "z" * 99] + [f"w{k}" for k in range(60)]

    def text(most):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(known, [1 / (k + 1) for k in range(len(known))], k=rng.randrange(most)))

    docs = [(None, "cat"), (-1, None), (-2, ""), (-3, "?!"), (5, "cat cat"), (5, "cat cat")] + [(k, text(60)) for k in range(600)]
    docs += [(1000 + k, docs[50][1]) for k in range(40)]  # copies tie
    items = [(1, None), (2, ""), (3, "nowhere"), (4, "cat"), (None, "moon cat")] + [(10 + k, text(12)) for k in range(20)]
    found = best_documents(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int"),
                           spark.createDataFrame(items, "item_id long, text string"), 10, at_once, tree_rows).collect()
    assert sorted(map(tuple, found), key=str) == sorted(all_scores(docs, items, 10), key=str)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert best_documents(some.limit(0), items).count() == 0
    assert best_documents(some, items.limit(0)).count() == 0


def test_far_balls_are_left_out():
    rng = np.random.default_rng(3)
    near, far = rng.integers(900, 1000, (64, 4)), rng.integers(1, 100, (2000, 4))
    values = np.concatenate([far, near])
    rows = SparseRows(np.arange(len(values) + 1) * 4, np.tile(np.arange(4), len(values)), values.ravel())
    queries = SparseRows(np.array([0, 4]), np.arange(4), np.ones(4, np.int64))
    tree, seen = BallTree(np.arange(len(values)), rows, queries, 4), []

    class Watched(Best):
        def add(self, ids, scores):
            seen.extend(ids.tolist())
            super().add(ids, scores)

    best = Watched(5)
    tree.search(0, best)
    assert best.scores.tolist() == sorted(values.sum(axis=1).tolist())[:-6:-1]
    assert len(seen) < 200
