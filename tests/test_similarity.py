"""Similar users against the cosine of all pairs, on made-up visits."""

import math
import random

from compare import duck, same_rows
from dwellgrid.operators.similarity import similar_users
from dwellgrid.plans.analyses import user_similarity_lsh
from dwellgrid.plans.analyses_sql import USER_SIMILARITY_SQL

VISITS = "user_id long, seed_x long, seed_y long, n_visits long"


def all_pairs(rows):
    """For each user the exact ten most similar others, as {(user, other): cosine}, and the cosine of any pair."""
    visits = {}
    for user, x, _, n in rows:
        visits.setdefault(user, {})[x] = n
    size = {u: math.sqrt(sum(n * n for n in v.values())) for u, v in visits.items()}

    def cosine(a, b):
        return sum(n * visits[b].get(x, 0) for x, n in visits[a].items()) / (size[a] * size[b])

    best = {}
    for a in visits:
        ranked = sorted((-round(cosine(a, b), 12), b) for b in visits if b != a)[:10]
        best.update({(a, b): -c for c, b in ranked if c < 0})
    return best, cosine


def test_most_similar_users_are_found(spark):
    # One region that everybody visits, and 40 groups with favourite regions of their own.
    rng = random.Random(4)
    rows = []
    for user in range(800):
        group = user % 40
        regions = {0: rng.randrange(1, 4)} | {1 + 5 * group + rng.randrange(5): rng.randrange(2, 9) for _ in range(3)}
        rows += [(user, x, -x, n) for x, n in regions.items()]
    got = similar_users(spark.createDataFrame(rows, VISITS)).collect()
    best, cosine = all_pairs(rows)
    pairs = {(r.user_id, r.other_id) for r in got}
    assert len(pairs) == len(got)
    assert all(math.isclose(r.similarity, cosine(r.user_id, r.other_id), rel_tol=1e-9) for r in got)
    assert len(pairs & best.keys()) >= 0.8 * len(best)
    again = similar_users(spark.createDataFrame(rng.sample(rows, len(rows)), VISITS).repartition(5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_few_users_get_exact_lists(spark):
    rows = [(1, 0, 0, 2), (1, 1, 0, 1), (2, 0, 0, 4), (2, 1, 0, 2), (3, 1, 0, 5), (4, 9, 9, 1)]
    got = [(r.user_id, r.other_id, round(r.similarity, 6), r.sim_rank) for r in similar_users(spark.createDataFrame(rows, VISITS)).collect()]
    low = round(1 / math.sqrt(5), 6)
    assert sorted(got) == [(1, 2, 1.0, 1), (1, 3, low, 2), (2, 1, 1.0, 1), (2, 3, low, 2), (3, 1, low, 1), (3, 2, low, 2)]
    assert similar_users(spark.createDataFrame([], VISITS)).collect() == []


def test_job_matches_the_exact_lists_of_few_users(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert same_rows(user_similarity_lsh(spark, folder).toPandas(), duck(folder).execute(USER_SIMILARITY_SQL).df()) is None
