"""Per-day trajectories against their DuckDB reference SQL, element by element."""

import os

import pandas as pd
import pytest

from compare import duck
from dwellgrid.operators.tracks import gap_counts
from dwellgrid.params import Params
from dwellgrid.plans import analyses
from dwellgrid.plans.analyses_sql import USER_TRAJECTORY_DAYS_SQL


def _point(p):
    d = p.asDict() if hasattr(p, "asDict") else dict(p)
    return (pd.Timestamp(d["ts"]).tz_localize(None), int(d["seq"]), round(float(d["lat"]), 9),
            round(float(d["lon"]), 9))


def _rows(df):
    return sorted((int(r.user_id), pd.Timestamp(r.day), int(r.n_fixes), tuple(_point(p) for p in r.track))
                  for r in df.itertuples())


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_day_tracks_match_reference(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip("no such test data folder")
    actual = analyses.user_trajectory_days(spark, folder).toPandas()
    expected = duck(folder).execute(USER_TRAJECTORY_DAYS_SQL).df()
    assert len(actual) > 0
    assert _rows(actual) == _rows(expected)


def test_day_tracks_ordered_and_counted(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    df = analyses.user_trajectory_days(spark, folder)
    assert [f.name for f in df.schema.fields] == ["user_id", "day", "n_fixes", "track"]
    for r in df.collect():
        keys = [(p.ts, p.seq) for p in r.track]
        assert keys == sorted(keys) and len(set(p.seq for p in r.track)) == r.n_fixes
        assert all(p.ts.date() == r.day for p in r.track)


def test_gaps_are_counted_across_chunks(spark):
    # Made-up tracks of two users, each fix there twice; chunks of 20 rows.
    df = spark.range(200).selectExpr("id % 2 as user_id", "id as seq", "timestamp_seconds(id * id) as ts")
    gaps, fixes = gap_counts(df.unionAll(df), Params(chunk_rows=20))
    want = {(k % 2, (k + 2) ** 2 - k ** 2): 1 for k in range(198) if (k + 2) ** 2 - k ** 2 <= 600}
    assert {(r["user_id"], r["gap"]): r["c"] for r in gaps.collect()} == want
    assert sorted(map(tuple, fixes.collect())) == [(0, 100), (1, 100)]
