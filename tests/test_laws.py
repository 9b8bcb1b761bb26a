"""Queries without reference SQL, checked against their laws or brute force."""

import datetime as dt
import math
import os

import numpy as np

from dwellgrid.operators.places import dedupe_pois
from dwellgrid.plans import analyses, core, sketches


def test_dedupe_pois_groups(spark):
    t = dt.datetime(2022, 1, 1)
    # Made-up places for the test: the same café written in other case,
    # padded, and in decomposed Unicode a few metres apart; a namesake 2 km
    # away; a chain of entries each within 50 m of the next; one without position.
    rows = [
        (1, "Café Luna", 40.0, 116.0), (2, "  CAFÉ   luna ", 40.0002, 116.0),
        (3, "Café Luna", 40.0, 116.0003), (4, "Café Luna", 40.02, 116.0),
        (5, "Kiosk", 41.0, 117.0), (6, "kiosk", 41.0004, 117.0), (7, "KIOSK", 41.0008, 117.0),
        (8, "Café Luna", None, None),
    ]
    df = spark.createDataFrame([(i, n, "cafe", la, lo, None, t) for i, n, la, lo in rows],
                               "poi_id long, name string, category string, lat double, lon double, "
                               "town_id long, added_at timestamp")
    got = {r.poi_id: (r.canonical_id, r.group_size) for r in dedupe_pois(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 3), 6: (5, 3), 7: (5, 3), 8: (8, 1)}


def test_approx_distinct_users_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {(r.cell_x, r.cell_y): r.n_users for r in core.fix_cell_density(spark, folder).collect()}
    est = {(r.cell_x, r.cell_y): r.n_users_est
           for r in sketches.approx_distinct_users_per_cell(spark, folder).collect()}
    assert est.keys() == exact.keys()
    close = sum(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(est[k] - v) <= max(0.15 * v, 2) for k, v in exact.items())


def test_approx_dwell_quantiles_ranks(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    from dwellgrid.plans.context import Run
    run = Run(spark, folder)
    members = run.exclusive_membership().filter("seed_x is not null").select("seed_x", "seed_y", "dwell_s").collect()
    by_region = {}
    for r in members:
        by_region.setdefault((r.seed_x, r.seed_y), []).append(r.dwell_s)
    for r in sketches.approx_dwell_quantiles(spark, folder).collect():
        values = sorted(by_region[(r.seed_x, r.seed_y)])
        n = len(values)
        assert r.n_stays == n
        for q, got in ((0.5, r.dwell_p50), (0.9, r.dwell_p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_sample_user_tracks_repeatable_and_whole(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    a = analyses.sample_user_tracks(spark, folder, fraction=0.2)
    b = analyses.sample_user_tracks(spark, folder, fraction=0.2)
    assert sorted(a.select("seq").collect()) == sorted(b.select("seq").collect())
    fixes = core.parse_fixes(spark, folder)
    users = {r.user_id for r in a.select("user_id").distinct().collect()}
    whole = fixes.filter(fixes.user_id.isin(list(users))).count() if users else 0
    assert a.count() == whole
    n = fixes.select("user_id").distinct().count()
    assert abs(len(users) - 0.2 * n) <= 3 * np.sqrt(0.2 * n) + 1


def test_transport_mode_classifier_beats_half(spark, data_root):
    from dwellgrid.plans import learning
    out = learning.transport_mode_classifier(spark, os.path.join(data_root, "sf0.1")).toPandas()
    assert (out.first_seq % 5 == 0).all()
    if len(out) >= 50:
        assert (out["mode"] == out["predicted"]).mean() >= 0.5
