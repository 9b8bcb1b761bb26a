"""The chunked segmentation equals one sequential scan of each whole track."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from dwellgrid.operators.segments import scan_track, segment_fixes, segment_runs, with_chunks
from dwellgrid.operators.stays import stay_points
from dwellgrid.params import Params


def _track(seed, n_users=3, n=1500):
    # Made-up tracks for the test: stays (small jitter) alternate with moves,
    # sampled every 1-90 s, with a long overnight stay and repeated rows.
    rng = np.random.default_rng(seed)
    rows, seq = [], 0
    for u in range(n_users):
        t, lat, lon = 1_600_000_000, 40.0 + u, 116.0
        for i in range(n):
            phase = (i // 60) % 3
            if phase == 0:
                lat += rng.normal(0, 0.00002)
                lon += rng.normal(0, 0.00002)
            else:
                lat += rng.normal(0.0004, 0.0002)
                lon += rng.normal(0.0003, 0.0002)
            t += int(rng.integers(1, 90)) if i % 500 else 8 * 3600
            seq += 1
            rows.append((u, seq, t, lat, lon))
    rows += rows[10:20]  # copies of earlier rows
    return pd.DataFrame(rows, columns=["user_id", "seq", "epoch", "lat", "lon"])


def _sequential(pdf, rule):
    out = {}
    for _, g in pdf.drop_duplicates("seq").sort_values(["user_id", "epoch", "seq"]).groupby("user_id"):
        seq = g["seq"].to_numpy()
        idx, ex, _ = scan_track(g["lat"].to_numpy(), g["lon"].to_numpy(), seq, rule)
        for s, a, e in zip(seq, seq[idx], ex):
            out[int(s)] = (int(a), bool(e))
    return out


@pytest.mark.parametrize("rule", ["include", "exclude"])
@pytest.mark.parametrize("params", [
    Params(chunk_rows=20),
    Params(chunk_rows=400),
    Params(),  # one chunk per track
])
def test_chunked_equals_sequential(spark, rule, params):
    pdf = _track(3)
    df = spark.createDataFrame(pdf).selectExpr(
        "user_id", "seq", "timestamp_seconds(epoch) as ts", "lat", "lon")
    labels = segment_fixes(df, rule, params).collect()
    got = {r.seq: (r.anchor_seq, r.is_exit if rule == "include" else False) for r in labels}
    want = _sequential(pdf, rule)
    if rule == "exclude":
        want = {k: (v[0], False) for k, v in want.items()}
    assert got == want


def test_unknown_rule_rejected(spark):
    df = spark.createDataFrame([(1, 1, dt.datetime(2021, 1, 1), 0.0, 0.0)], "user_id long, seq long, ts timestamp, lat double, lon double")
    with pytest.raises(ValueError):
        segment_fixes(df, "sideways")


def test_chunks_stay_even_with_a_wrong_clock(spark):
    # Made-up track: one fix dated 1980 among fixes of one day.
    df = spark.range(10_000).selectExpr("1L as user_id", "id as seq", "0D as lat", "0D as lon",
                                        "timestamp_seconds(if(id = 5, 315532800, 1600000000 + id)) as ts")
    sizes = [r["count"] for r in with_chunks(df, Params(chunk_rows=500)).groupBy("chunk_no").count().collect()]
    assert max(sizes) < 1500


def test_times_of_all_years_pass(spark):
    df = spark.sql("""select 1L user_id, id seq, 40D lat, 116D lon, try_to_timestamp(t) ts from values
        (1L, '0001-01-01 00:00:00'), (2L, '0001-01-01 01:00:00'), (3L, '9999-12-31 23:00:00') as v(id, t)""")
    row = stay_points(df).selectExpr("string(arrival) a", "string(leave) b", "n_fixes").first()
    assert tuple(row) == ("0001-01-01 00:00:00", "9999-12-31 23:00:00", 3)


def test_each_partition_of_chunks_is_in_track_order(spark):
    # Chunks are scanned a partition at a time, so many short tracks cost no more than a few long ones.
    df = spark.range(3000).selectExpr("(id * 7919) % 500 as user_id", "id as seq", "0D as lat", "0D as lon",
                                      "timestamp_seconds(1600000000 + (id * 104729) % 3000) as ts")
    parts = with_chunks(df, Params(chunk_rows=500)).select("user_id", "ts", "seq").rdd.glom().collect()
    assert sum(map(len, parts)) == 3000 and all(p == sorted(p) for p in parts)


@pytest.mark.parametrize("chunk_rows", [20, 400, 50_000])
def test_runs_sum_up_each_segment(spark, chunk_rows):
    pdf = _track(5)
    df = spark.createDataFrame(pdf).selectExpr("user_id", "seq", "timestamp_seconds(epoch) as ts", "lat", "lon")
    runs = segment_runs(df, "include", Params(chunk_rows=chunk_rows)).toPandas()
    want = pd.Series({s: a for s, (a, _) in _sequential(pdf, "include").items()}).value_counts().to_dict()
    assert runs.groupby("anchor_seq")["n_fixes"].sum().to_dict() == want
    once = pdf.drop_duplicates("seq")
    assert np.isclose(runs["lat"].sum(), once["lat"].sum()) and np.isclose(runs["lon"].sum(), once["lon"].sum())


def test_short_tracks_have_one_run_for_each_segment(spark):
    # Made-up tracks: 100 users of 50 fixes each at one place.
    df = spark.range(5000).selectExpr("id % 100 as user_id", "id as seq", "0D as lat", "0D as lon", "timestamp_seconds(1600000000 + id) as ts")
    runs = segment_runs(df).groupBy("user_id").count().toPandas()
    # Only the first user of a partition may have a track that goes on from the partition before.
    assert len(runs) == 100 and runs["count"].sum() == 50 + 99


def test_typed_fixes_are_read_from_columnar_files(spark):
    """They are read three times, to count them, to find the ranges and to deal them out."""
    fixes = spark.sql("SELECT 1L AS user_id, id AS seq, timestamp_seconds(id) AS ts, 0D AS lat, 0D AS lon FROM range(9)")
    chunks = with_chunks(fixes)
    assert chunks.count() == 9 and all(f.endswith(".parquet") for f in chunks.inputFiles()) and chunks.inputFiles()


def test_large_tables_have_longer_chunks(spark):
    # Each partition has fixed costs, which would otherwise outweigh the scan itself.
    df = spark.range(100_000).selectExpr("id % 100 as user_id", "id as seq", "0D as lat", "0D as lon", "timestamp_seconds(id) as ts")
    cores = spark.sparkContext.defaultParallelism
    assert with_chunks(df, Params(chunk_rows=100)).rdd.getNumPartitions() <= max(4 * cores, 200)
