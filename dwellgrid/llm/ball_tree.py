"""An exact inner-product search tree over sparse vectors of whole numbers, none negative."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """Rows of columns with values; row k has the entries from ``starts[k]`` to ``starts[k + 1]``, at least one."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return SparseRows(starts, self.columns[entries], self.values[entries])

    def dense(self, row: int, width: int) -> np.ndarray:
        out = np.zeros(width, self.values.dtype)
        entries = slice(self.starts[row], self.starts[row + 1])
        out[self.columns[entries]] = self.values[entries]
        return out

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of each row with a vector, exact for whole numbers."""
        return np.add.reduceat(self.values * dense[self.columns], self.starts[:-1])


@dataclass(frozen=True)
class Ball:
    """A set of rows within a radius of their mean; ``limits`` holds what none of their products with a query exceeds."""

    limits: np.ndarray
    parts: tuple[Ball, Ball] | None  # none in a leaf, which has the rows themselves
    ids: np.ndarray
    rows: SparseRows


class BallTree:
    """Rows in nested balls, to be searched for ``queries``; both have ``width`` columns."""

    def __init__(self, ids: np.ndarray, rows: SparseRows, queries: SparseRows, width: int, leaf_rows: int = 32):
        self.queries, self.width, self.leaf_rows = queries, width, leaf_rows
        self.lengths = np.sqrt(np.add.reduceat(np.square(queries.values.astype(float)), queries.starts[:-1]))
        self.top = self._ball(ids, rows)

    def _ball(self, ids: np.ndarray, rows: SparseRows) -> Ball:
        centre = np.bincount(rows.columns, weights=rows.values, minlength=self.width) / len(rows)
        square, squares = centre @ centre, np.add.reduceat(np.square(rows.values.astype(float)), rows.starts[:-1])
        apart = squares - 2 * rows.dot(centre) + square
        # Rounding moves a squared distance by far less than this part of the numbers it is made of.
        radius = np.sqrt(np.maximum(apart, 0) + 1e-9 * (squares + square)).max()
        limits = (self.queries.dot(centre) + self.lengths * radius) * (1 + 1e-9) + 1
        if len(rows) <= self.leaf_rows:
            return Ball(limits, None, ids, rows)
        # Two rows far apart give the direction; half of the rows go to each side of the middle.
        far = rows.dense(int(apart.argmax()), self.width)
        other = rows.dense(int((squares - 2 * rows.dot(far)).argmax()), self.width)
        order = np.argsort(rows.dot(far - other), kind="stable")
        parts = tuple(self._ball(ids[half], rows.take(half)) for half in np.array_split(order, 2))
        return Ball(limits, parts, ids[:0], rows.take(order[:0]))

    def search(self, query: int, best: Best) -> None:
        """Show ``best`` every row whose product with a query could belong to it, most promising balls first."""
        asked = self.queries.dense(query, self.width)
        waiting, made = [(-self.top.limits[query], 0, self.top)], 1
        while waiting and -waiting[0][0] >= best.least:
            limit, _, ball = heapq.heappop(waiting)
            if ball.parts is None:
                best.add(ball.ids, ball.rows.dot(asked))
                continue
            for part in ball.parts:
                heapq.heappush(waiting, (max(limit, -part.limits[query]), made, part))
                made += 1


class Best:
    """The ``k`` highest positive scores so far with their ids; of equal scores the smaller ids."""

    def __init__(self, k: int):
        self.k = k
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        first = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[first], scores[first]
        if len(first) == self.k:
            self.least = int(self.scores[-1])
