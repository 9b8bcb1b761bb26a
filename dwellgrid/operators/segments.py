"""Cutting each user's track into segments around anchors.

The rule is a recurrence along a user's ordered fixes.  The first fix anchors a
segment; the segment runs to the first later fix more than `distance_m` from the
anchor (the exit fix).  Under the ``include`` rule the exit fix closes the
segment and the fix after it anchors the next one; under ``exclude`` the exit
fix itself anchors the next segment.  Distance is always measured from the
anchor, never from the previous fix, so neither ``lag`` with a running sum nor a
session window can express it.

Scaling.  A single user may hold a large share of all rows, so a long track is
never processed as one task.  All fixes are range-partitioned in track order, so a
partition holds a bounded number of them whatever their clocks say, and each
user's part of a partition is a chunk (see `with_chunks`).  Chunks are cut in
three Spark stages:

1. *Speculative scan* (parallel over (user, chunk) groups): each chunk is cut as
   if its first fix were an anchor, and summarised by its speculative end state
   and its radius (largest distance from its first fix).  A chunk that opens its
   user's track is final then, and stay points need only the sums of its segments.
2. *Walk* (per user, over the chunk summaries only, a few rows per day): the
   true state entering each chunk is carried forward.  A chunk entered with an
   open anchor lying within `distance_m` of all its fixes (checked exactly with
   the triangle inequality on the radius) is absorbed whole; otherwise it is
   marked for a re-scan from the entering anchor.
3. *Re-scan* (parallel over marked chunks): the chunk is cut from the entering
   anchor until the cut lands on an anchor the speculative scan also had; from
   there on both are identical, so only that prefix is replaced.

If a re-scan never re-synchronises, its end state is fed back into the walk and
stages 2-3 repeat for the chunks after it, until nothing changes.  The result
is identical to one sequential pass over each whole track.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellgrid.params import DEFAULT, EARTH_RADIUS_M, Params
from dwellgrid.session import saved

RULES = ("include", "exclude")

# Slack for the exact absorption test: the computed haversine values carry a
# relative rounding error far below this many metres.
_ABSORB_SLACK_M = 1e-6


# ---------------------------------------------------------------------------
# Sequential kernel (NumPy, one ordered run of fixes)
# ---------------------------------------------------------------------------

def _dist_from(a_phi, a_lam, a_cos, phi, lam, cphi):
    h = np.sin((phi - a_phi) / 2) ** 2 + a_cos * cphi * np.sin((lam - a_lam) / 2) ** 2
    h = np.minimum(h, 1.0)
    return 2 * EARTH_RADIUS_M * np.arctan2(np.sqrt(h), np.sqrt(1 - h))


def _first_beyond(phi, lam, cphi, a_phi, a_lam, a_cos, start, limit):
    """First index j >= start whose fix is more than `limit` metres from the
    anchor, searching in growing blocks; -1 when there is none."""
    n = len(phi)
    s, block = start, 16
    while s < n:
        e = min(n, s + block)
        d = _dist_from(a_phi, a_lam, a_cos, phi[s:e], lam[s:e], cphi[s:e])
        hit = np.flatnonzero(d > limit)
        if hit.size:
            return s + int(hit[0])
        s, block = e, min(block * 2, 1 << 16)
    return -1


def scan_track(lat, lon, seqs, rule="include", limit=200.0, entry=None, spec_anchor=None):
    """Cut one ordered run of fixes into segments.

    entry: None when the first fix anchors a segment, else ``(seq, lat, lon)`` of
    an open anchor carried in from before the run.
    spec_anchor: optional anchor seqs of a scan of the same run started at its
    first fix; when the cut lands on an anchor that scan also had, the scan
    stops because the remainder is identical.

    Returns (anchor_idx, is_exit, stop): anchor_idx[i] is the index of the
    anchor of fix i, -1 for the entry anchor; rows at or after `stop` were not
    cut (they equal `spec_anchor`).  is_exit marks exit fixes under ``include``.
    """
    if rule not in RULES:
        raise ValueError(f"unknown segmentation rule {rule!r}; expected one of {RULES}")
    n = len(lat)
    anchor = np.full(n, -2, dtype=np.int64)
    is_exit = np.zeros(n, dtype=bool)
    if n == 0:
        return anchor, is_exit, 0
    phi = np.radians(np.asarray(lat, dtype=np.float64))
    lam = np.radians(np.asarray(lon, dtype=np.float64))
    cphi = np.cos(phi)
    if entry is None:
        a, seg_start, s = 0, 0, 1
        a_phi, a_lam = phi[0], lam[0]
    else:
        a, seg_start, s = -1, 0, 0
        a_phi, a_lam = np.radians(entry[1]), np.radians(entry[2])
    a_cos = np.cos(a_phi)
    while True:
        j = _first_beyond(phi, lam, cphi, a_phi, a_lam, a_cos, s, limit)
        if j < 0:
            anchor[seg_start:] = a
            return anchor, is_exit, n
        if rule == "include":
            anchor[seg_start:j + 1] = a
            is_exit[j] = True
            nxt = j + 1
            if nxt >= n:
                return anchor, is_exit, n
        else:
            anchor[seg_start:j] = a
            nxt = j
        if spec_anchor is not None and spec_anchor[nxt] == seqs[nxt]:
            return anchor, is_exit, nxt
        a, seg_start, s = nxt, nxt, nxt + 1
        a_phi, a_lam, a_cos = phi[nxt], lam[nxt], cphi[nxt]


# ---------------------------------------------------------------------------
# Spark stages
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class _Layout:
    lead: tuple  # order columns before ts (constant within a chunk), e.g. copy_id
    lead_types: tuple

    @property
    def keys(self):
        return ["user_id", *self.lead, "chunk_no"]

    def key_fields(self):
        return ([T.StructField("user_id", T.LongType())]
                + [T.StructField(c, t) for c, t in zip(self.lead, self.lead_types)]
                + [T.StructField("chunk_no", T.LongType())])


def _labels_schema(lay: _Layout) -> T.StructType:
    return T.StructType(lay.key_fields() + [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("first_ts", T.LongType()),
        T.StructField("n_fixes", T.LongType()),
        T.StructField("anchor_seq", T.LongType()),
        T.StructField("anchor_lat", T.DoubleType()),
        T.StructField("anchor_lon", T.DoubleType()),
        T.StructField("is_exit", T.BooleanType()),
        T.StructField("radius", T.DoubleType()),
        T.StructField("first_lat", T.DoubleType()),
        T.StructField("first_lon", T.DoubleType()),
    ])


def _plan_schema(lay: _Layout) -> T.StructType:
    return T.StructType(lay.key_fields() + [
        T.StructField("mode", T.StringType()),
        T.StructField("entry_seq", T.LongType()),
        T.StructField("entry_lat", T.DoubleType()),
        T.StructField("entry_lon", T.DoubleType()),
    ])


def _rescan_schema(lay: _Layout) -> T.StructType:
    return T.StructType(lay.key_fields() + [
        T.StructField("entry_seq", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("anchor_seq", T.LongType()),
        T.StructField("anchor_lat", T.DoubleType()),
        T.StructField("anchor_lon", T.DoubleType()),
        T.StructField("is_exit", T.BooleanType()),
        T.StructField("is_last", T.BooleanType()),
    ])


def _spec_fn(lay: _Layout, rule: str, limit: float, merge: bool = False):
    """Scan of one partition in track order, each of its chunks from its own first fix.

    With `merge`, a segment of a chunk that opens its user's track becomes one row.
    The last row of a chunk also has the chunk's first position and its radius around it.
    """
    groups = ["user_id", *lay.lead]

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(b.num_rows for b in batches):
            return
        rows = pa.Table.from_batches(batches)
        copies = rows.select([*groups, "seq"]).to_pandas().duplicated().to_numpy()
        if copies.any():
            rows = rows.filter(pa.array(~copies))
        lat, lon, seq = (rows[c].to_numpy() for c in ("lat", "lon", "seq"))
        opens = np.arange(len(seq)) == 0
        for values in (rows[c].to_numpy() for c in groups):
            opens[1:] |= values[1:] != values[:-1]
        starts = [*np.flatnonzero(opens).tolist(), len(seq)]
        anchor, is_exit, radius = np.empty(len(seq), np.int64), np.empty(len(seq), bool), np.zeros(len(seq))
        for a, b in zip(starts, starts[1:]):
            idx, is_exit[a:b], _ = scan_track(lat[a:b], lon[a:b], seq[a:b], rule, limit)
            anchor[a:b] = idx + a
            phi, lam = np.radians(lat[a:b]), np.radians(lon[a:b])
            radius[b - 1] = _dist_from(phi[0], lam[0], np.cos(phi[0]), phi, lam, np.cos(phi)).max()
        ends, opening = np.zeros(len(seq), bool), np.repeat(starts[:-1], np.diff(starts))
        ends[np.array(starts[1:]) - 1] = True
        ts, first = rows["ts"].to_numpy(), np.arange(len(seq))
        if merge:
            # The partition's first user may have earlier fixes in the partition before.
            user = rows["user_id"].to_numpy()
            later = np.zeros(len(seq), bool)
            for a, b in zip(starts, starts[1:]):
                later[a:b] = a == 0 or user[a] == user[a - 1]
            first = np.flatnonzero(later | (anchor == np.arange(len(seq))))
        last = np.append(first[1:], len(seq)) - 1
        run, anchor = np.repeat(np.arange(len(first)), last - first + 1), anchor[last]
        found = {"lat": np.bincount(run, lat), "lon": np.bincount(run, lon), "first_ts": ts[first], "n_fixes": last - first + 1,
                 "anchor_seq": seq[anchor], "anchor_lat": lat[anchor], "anchor_lon": lon[anchor],
                 "is_exit": is_exit[last]}
        out = rows.select([*lay.keys, "seq", "ts"]).take(pa.array(last))
        for name, values in found.items():
            out = out.append_column(name, pa.array(values))
        for name, values in {"radius": radius, "first_lat": lat[opening], "first_lon": lon[opening]}.items():
            out = out.append_column(name, pa.array(values[last], mask=~ends[last]))
        yield from out.to_batches(max_chunksize=10_000)

    return fn


def _walk_fn(lay: _Layout, limit: float):
    """Walk over chunk summaries in track order, each after the known results of its re-scans."""
    n_keys = len(lay.keys)

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user, state = None, None  # state: open anchor (seq, lat, lon) entering the next chunk
        known_key, known_end = None, {}
        for batch in batches:
            found, is_chunk = [], []
            for r in zip(*(c.to_pylist() for c in batch.columns)):
                key, (chunk, entry_seq, first_lat, first_lon, radius), end = r[:n_keys], r[n_keys:n_keys + 5], r[n_keys + 5:]
                if key != known_key:
                    known_key, known_end = key, {}
                is_chunk.append(chunk)
                if not chunk:
                    known_end[entry_seq] = end
                    continue
                if key[0] != user:
                    user, state = key[0], None
                if state is None:
                    found.append(("spec", None, None, None))
                else:
                    pa_, la = np.radians(state[1]), np.radians(state[2])
                    d = _dist_from(pa_, la, np.cos(pa_), np.radians(first_lat), np.radians(first_lon), np.cos(np.radians(first_lat)))
                    if d + radius <= limit - _ABSORB_SLACK_M:
                        found.append(("absorb", *state))
                        end = (*state, True)
                    else:
                        found.append(("rescan", *state))
                        end = known_end.get(state[0], end)
                state = end[:3] if end[3] else None
            keys = [batch.column(k).filter(pa.array(is_chunk, pa.bool_())) for k in range(n_keys)]
            types = (pa.string(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*keys, *(pa.array([f[k] for f in found], t) for k, t in enumerate(types))],
                [*lay.keys, "mode", "entry_seq", "entry_lat", "entry_lon"])

    return fn


def _rescan_fn(lay: _Layout, rule: str, limit: float):
    keys = lay.keys

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ts", "seq"], kind="mergesort")
        lat = pdf["lat"].to_numpy(np.float64)
        lon = pdf["lon"].to_numpy(np.float64)
        seq = pdf["seq"].to_numpy(np.int64)
        e = pdf.iloc[0]
        entry = (int(e["entry_seq"]), float(e["entry_lat"]), float(e["entry_lon"]))
        idx, is_exit, stop = scan_track(lat, lon, seq, rule, limit, entry=entry,
                                        spec_anchor=pdf["anchor_seq"].to_numpy(np.int64))
        idx, is_exit = idx[:stop], is_exit[:stop]
        head = pdf.iloc[:stop]
        from_entry = idx < 0
        safe = np.where(from_entry, 0, idx)
        out = head[keys + ["entry_seq", "seq"]].copy()
        out["anchor_seq"] = np.where(from_entry, entry[0], seq[safe])
        out["anchor_lat"] = np.where(from_entry, entry[1], lat[safe])
        out["anchor_lon"] = np.where(from_entry, entry[2], lon[safe])
        out["is_exit"] = is_exit
        out["is_last"] = np.arange(stop) == len(pdf) - 1
        if stop == 0:
            # A marker row (null seq) records that this (chunk, entry) was
            # re-scanned even though it re-synchronised at once.
            return pdf.iloc[:1][keys + ["entry_seq"]].assign(
                seq=None, anchor_seq=None, anchor_lat=None, anchor_lon=None, is_exit=None, is_last=False)
        return out

    return fn


def with_chunks(fixes: DataFrame, params: Params = DEFAULT, lead: tuple = ()) -> DataFrame:
    """Add chunk_no, which never decreases along a user's track; ts becomes microseconds.

    Each partition of the result is in track order and holds whole chunks.
    The typed fixes are saved first, as range partitioning reads its input twice.
    A partition holds about `chunk_rows` fixes, or up to five times as many once every
    core has several, as each partition has fixed costs.  Copies of a row fall into the same one.  Times are passed on as integers because the scan's tables hold
    only the years 1677 to 2262.
    """
    typed = saved(fixes.withColumn("ts", F.unix_micros("ts")), "typed-fixes")
    rows, cores = typed.count(), fixes.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(-(-rows // params.chunk_rows), max(4 * cores, -(-rows // (5 * params.chunk_rows)))))
    track = ["user_id", *lead, "ts", "seq"]
    dealt = typed.repartitionByRange(parts, *track).sortWithinPartitions(*track)
    return dealt.withColumn("chunk_no", F.spark_partition_id().cast("bigint"))


def segment_fixes(fixes: DataFrame, rule: str = "include", params: Params = DEFAULT,
                  lead: tuple = (), cached: list | None = None) -> DataFrame:
    """Label each fix with the anchor of its segment.

    fixes: user_id, seq, ts, lat, lon (and the `lead` order columns); copies
    sharing (user_id, lead, seq) are removed.  Different fixes of a user need
    different seqs, also across `lead`, as anchors are known by them.  Fixes are ordered per user by
    (*lead, ts, seq).

    Returns user_id, *lead, chunk_no, seq, ts, lat, lon, anchor_seq, is_exit.
    `cached` is as in `segment_runs`.
    """
    return segment_runs(fixes, rule, params, lead, cached, merge=False).drop("first_ts", "n_fixes")


def segment_runs(fixes: DataFrame, rule: str = "include", params: Params = DEFAULT,
                 lead: tuple = (), cached: list | None = None, merge: bool = True) -> DataFrame:
    """As `segment_fixes`, with one row for a run of `n_fixes` fixes of a segment.

    seq, ts and is_exit are those of the run's last fix, first_ts is the time of its
    first one, and lat and lon are sums.  Most segments are one run; a long track's
    later chunks have a run for each fix, and so has every chunk without `merge`.

    The speculative runs are cached for the rounds and the result; pass a
    list as `cached` to receive them and unpersist them once the result (or
    something derived from it) has been materialized.
    """
    if rule not in RULES:
        raise ValueError(f"unknown segmentation rule {rule!r}; expected one of {RULES}")
    spark = fixes.sparkSession
    lead = tuple(lead)
    lay = _Layout(lead, tuple(fixes.schema[c].dataType for c in lead))
    keys, limit = lay.keys, float(params.distance_m)

    chunked = with_chunks(fixes.select("user_id", *lead, "seq", "ts", "lat", "lon"), params, lead)

    # 1. speculative scan of every chunk from its own first fix
    spec = chunked.mapInArrow(_spec_fn(lay, rule, limit, merge), _labels_schema(lay)).persist()
    summary = spec.filter(F.col("radius").isNotNull()).select(
        *keys, "first_lat", "first_lon", "radius",
        F.col("anchor_seq").alias("end_seq"), F.col("anchor_lat").alias("end_lat"), F.col("anchor_lon").alias("end_lon"),
        (~F.col("is_exit") if rule == "include" else F.lit(True)).alias("end_open"),
    )
    summary = summary.persist()
    if cached is not None:
        cached += [spec, summary]

    known_schema = T.StructType(lay.key_fields() + [
        T.StructField("entry_seq", T.LongType()), T.StructField("end_seq", T.LongType()),
        T.StructField("end_lat", T.DoubleType()), T.StructField("end_lon", T.DoubleType()),
        T.StructField("end_open", T.BooleanType())])
    known = spark.createDataFrame([], known_schema)
    ends_of = ["end_seq", "end_lat", "end_lon", "end_open"]
    rescans = None
    while True:
        # 2. walk the chunk summaries of each user, carrying the entering anchor
        steps = summary.select(*keys, F.lit(True).alias("is_chunk"), F.lit(0).cast("bigint").alias("entry_seq"),
                               "first_lat", "first_lon", "radius", *ends_of).unionByName(
            known.select(*keys, F.lit(False).alias("is_chunk"), "entry_seq", *ends_of), allowMissingColumns=True)
        plan = _materialize(steps.repartition("user_id").sortWithinPartitions(*keys, "is_chunk")
                            .mapInArrow(_walk_fn(lay, limit), _plan_schema(lay)))
        todo = plan.filter(F.col("mode") == "rescan")
        if rescans is not None:
            todo = todo.join(rescans.select(*keys, "entry_seq").distinct(), keys + ["entry_seq"], "left_anti")
        todo = _materialize(todo)
        if todo.isEmpty():
            break
        # 3. re-scan marked chunks from their entering anchor until re-synchronised
        fresh = (spec.join(F.broadcast(todo.select(*keys, "entry_seq", "entry_lat", "entry_lon")), keys)
                 .groupBy(*keys)
                 .applyInPandas(_rescan_fn(lay, rule, limit), _rescan_schema(lay)))
        fresh = _materialize(fresh)
        rescans = fresh if rescans is None else _materialize(rescans.unionByName(fresh))
        ends = fresh.filter("is_last").select(
            *keys, "entry_seq", F.col("anchor_seq").alias("end_seq"),
            F.col("anchor_lat").alias("end_lat"), F.col("anchor_lon").alias("end_lon"),
            (~F.col("is_exit") if rule == "include" else F.lit(True)).alias("end_open"))
        known = _materialize(known.unionByName(ends))

    # Few chunks differ from their speculative scan, so only their fixes are joined with the re-scanned ones.
    labels = spec.join(F.broadcast(plan.filter("mode != 'spec'")), keys, "left").withColumn("mode", F.coalesce("mode", F.lit("spec")))
    kept = labels.withColumns({"r_anchor": F.lit(None).cast("bigint"), "r_exit": F.lit(None).cast("boolean")})
    if rescans is not None:
        chosen = rescans.join(plan.select(*keys, "entry_seq"), keys + ["entry_seq"], "left_semi")
        changed = labels.filter("mode = 'rescan'").join(
            chosen.select(*keys, "seq", F.col("anchor_seq").alias("r_anchor"), F.col("is_exit").alias("r_exit")),
            keys + ["seq"], "left")
        kept = kept.filter("mode != 'rescan'").unionByName(changed)
    absorbed = F.col("mode") == "absorb"
    return kept.select(
        *keys, "seq", F.timestamp_micros("ts").alias("ts"), "lat", "lon",
        F.timestamp_micros("first_ts").alias("first_ts"), "n_fixes",
        F.when(absorbed, F.col("entry_seq")).otherwise(F.coalesce("r_anchor", "anchor_seq")).alias("anchor_seq"),
        F.when(absorbed, F.lit(False)).otherwise(F.coalesce("r_exit", "is_exit")).alias("is_exit"),
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Write a reused intermediate to the checkpoint folder and cut its lineage;
    it keeps its partitioning and survives the loss of executors."""
    from dwellgrid.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def number_segments(labels: DataFrame, lead: tuple = ()) -> DataFrame:
    """Add segment_no: 0 for each user's first segment, rising by 1.

    Counts anchors per chunk, takes a prefix sum over the (few) chunks of each
    user, then a running count inside each chunk, so no window spans a whole
    track.
    """
    keys = ["user_id", *lead, "chunk_no"]
    is_anchor = (F.col("anchor_seq") == F.col("seq")).cast("bigint")
    per_chunk = labels.groupBy(*keys).agg(F.sum(is_anchor).alias("n_anchor"))
    w_user = Window.partitionBy("user_id").orderBy(*lead, "chunk_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(*keys, F.coalesce(F.sum("n_anchor").over(w_user), F.lit(0)).alias("before"))
    w_chunk = (Window.partitionBy(*keys).orderBy("ts", "seq")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (labels.withColumn("in_chunk", F.sum(is_anchor).over(w_chunk))
            .join(offsets, keys)
            .withColumn("segment_no", F.col("before") + F.col("in_chunk") - 1)
            .drop("in_chunk", "before"))
