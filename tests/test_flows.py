"""Region ranks by travel against the exact solution, on small made-up moves."""

import random

import numpy as np
import pytest

from dwellgrid.operators.flows import flow_rank

MOVES = "from_seed_x long, from_seed_y long, to_seed_x long, to_seed_y long, n_transitions long"


def ranked(spark, n, moves):
    regions = spark.createDataFrame([(k, -k) for k in range(n)], "seed_x long, seed_y long")
    rows = [(a, -a, b, -b, times) for (a, b), times in moves.items()]
    return {r.seed_x: r.score for r in flow_rank(regions, spark.createDataFrame(rows, MOVES)).collect()}


def exact(n, moves, follow=0.85):
    """The long-run distribution, by solving its equations."""
    step = np.zeros((n, n))
    for (a, b), times in moves.items():
        step[a, b] = times
    out = step.sum(axis=1, keepdims=True)
    step = np.where(out > 0, follow * step / np.maximum(out, 1) + (1 - follow) / n, 1 / n)
    return np.linalg.solve(np.vstack([(step.T - np.eye(n))[:-1], np.ones(n)]), np.eye(n)[-1])


def test_scores_within_the_error(spark):
    rng = random.Random(1)
    moves = {}
    for _ in range(60):
        a, b = rng.sample(range(22), 2)  # regions from 22 on have no moves
        if a % 5:  # no way out of every fifth region
            moves[a, b] = rng.randrange(1, 9)
    found, want = ranked(spark, 25, moves), exact(25, moves)
    assert sum(found.values()) == pytest.approx(1)
    assert [found[k] for k in range(25)] == pytest.approx(want.tolist(), rel=5e-4)


def test_a_single_region_and_none(spark):
    assert ranked(spark, 1, {}) == {0: 1.0}
    assert ranked(spark, 0, {}) == {}
