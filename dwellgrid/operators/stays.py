"""Stay points: segments that last long enough, summarised by centroid and times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.operators.segments import number_segments, segment_fixes, segment_runs
from dwellgrid.params import DEFAULT, Params

STAY_COLUMNS = ["user_id", "arrival", "leave", "lat", "lon", "n_fixes", "dwell_s"]


def segments_summary(runs: DataFrame, lead: tuple = (), with_tail: bool = False) -> DataFrame:
    """One row per segment: first and last time by position, plain mean of the
    fixes' degrees, fix count.  Aggregates are partial, so a segment spanning
    many chunks is combined map-side before its shuffle."""
    if lead:
        # Time may run backwards across lead groups: take times by position.
        order = F.struct(*[F.col(c) for c in (*lead, "ts", "seq")])
        first, last = F.min_by("first_ts", order), F.max_by("ts", order)
    else:
        # In (ts, seq) order the anchor has the least ts and the last fix the
        # greatest, so plain min/max keep the aggregate hash-based.
        first, last = F.min("first_ts"), F.max("ts")
    aggs = [
        first.alias("arrival"),
        last.alias("leave"),
        (F.sum("lat") / F.sum("n_fixes")).alias("lat"),
        (F.sum("lon") / F.sum("n_fixes")).alias("lon"),
        F.sum("n_fixes").alias("n_fixes"),
    ]
    aggs += [F.min_by(c, order).alias(c) for c in lead] if lead else []
    if with_tail:
        by_pos = F.struct(*[F.col(c) for c in (*lead, "ts", "seq")])
        aggs += [F.max_by("seq", by_pos).alias("last_seq"), F.max_by("is_exit", by_pos).alias("closed")]
    return (runs.groupBy("user_id", "anchor_seq").agg(*aggs)
            .withColumn("dwell_s", F.unix_seconds("leave") - F.unix_seconds("arrival")))


def stay_points(fixes: DataFrame, rule: str = "include", params: Params = DEFAULT,
                lead: tuple = (), with_tail: bool = False) -> DataFrame:
    """Stay points of valid fixes (user_id, seq, ts, lat, lon [, lead...]).

    A segment is a stay when its last fix is at least `min_dwell_s` after its
    anchor.  Columns: user_id, [lead...,] arrival, leave, lat, lon, n_fixes, dwell_s;
    with `with_tail` also last_seq and closed (the segment ended at an exit fix,
    so the fix after it anchors a new segment whatever comes later).
    """
    cached: list = []
    seg = segments_summary(segment_runs(fixes, rule, params, lead, cached=cached), lead, with_tail)
    tail = ["last_seq", "closed"] if with_tail else []
    stays = (seg.filter(F.col("dwell_s") >= params.min_dwell_s)
             .select("user_id", *lead, "arrival", "leave", "lat", "lon", "n_fixes", "dwell_s", *tail))
    return _release(stays.checkpoint(eager=True), cached)


def _release(result: DataFrame, cached: list) -> DataFrame:
    """Unpersist intermediates once `result` has been materialized."""
    for df in cached:
        df.unpersist()
    return result


def trajectory_segments(fixes: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Every fix with its segment under the include rule, before the dwell test:
    seq, user_id, ts, segment_no, anchor_seq, is_exit."""
    cached: list = []
    labels = number_segments(segment_fixes(fixes, "include", params, cached=cached))
    out = labels.select("seq", "user_id", "ts", "segment_no", "anchor_seq", "is_exit")
    return _release(out.checkpoint(eager=True), cached)
