"""Exact top-k unseen recommendations against a brute force over the factors."""

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from dwellgrid.operators.places import top_per_group
from dwellgrid.plans.learning import top_unseen_candidates


def _ratings():
    # Made-up visit counts: many light users, one user who has seen almost
    # every item, and items seen by very different numbers of users.
    rng = np.random.default_rng(3)
    rows = []
    for u in range(40):
        n = 11 if u == 0 else int(rng.integers(1, 4))
        for i in rng.choice(12, size=n, replace=False):
            rows.append((u, int(i), float(rng.integers(1, 6))))
    return rows


@pytest.mark.parametrize("side", ["user", "item"])
def test_top_unseen_matches_brute_force(spark, side):
    k = 3
    data = spark.createDataFrame(_ratings(), "user int, item int, rating float")
    model = ALS(implicitPrefs=True, rank=4, maxIter=5, seed=1, userCol="user", itemCol="item",
                ratingCol="rating").fit(data)
    who, what = ("user", "item") if side == "user" else ("item", "user")
    cand = top_unseen_candidates(model, data.select("user", "item"), side, k, light=4)
    got = top_per_group(cand, who, [F.desc("score")], k, "r").toPandas()

    uf = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    vf = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    seen = {(r.user, r.item) for r in data.collect()}
    mine, other = (uf, vf) if side == "user" else (vf, uf)
    for a, fa in mine.items():
        pair = (lambda b: (a, b)) if side == "user" else (lambda b: (b, a))
        want = sorted((float(fa @ fb) for b, fb in other.items() if pair(b) not in seen), reverse=True)[:k]
        have = sorted(got.loc[got[who] == a, "score"].tolist(), reverse=True)
        assert len(have) == len(want), a
        assert np.allclose(have, want, rtol=1e-4, atol=1e-5), a
        assert not any(pair(b) in seen for b in got.loc[got[who] == a, what]), a
