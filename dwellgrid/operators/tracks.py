"""Order-dependent track operators that need only the previous fix.

A window over a user's whole track would put a heavy user in one task.
Instead each track is cut into time chunks: the previous fix of a row is found
by a window inside its chunk, and for a chunk's first row it is the last fix of
the user's preceding chunk, taken from a small table of one row per chunk.
Running counts per user (piece and run numbers) use the same split: a count
per chunk, a prefix sum over the chunks, and a running count inside a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellgrid.functions.geo import haversine_m
from dwellgrid.functions.parsing import normalise_tag
from dwellgrid.operators.segments import with_chunks
from dwellgrid.params import DEFAULT, Params
from dwellgrid.session import saved


def _chunked(fixes: DataFrame, params: Params) -> DataFrame:
    return fixes.withColumn(
        "chunk_no", F.floor(F.unix_seconds("ts") / F.lit(params.chunk_s)).cast("bigint"))


def with_previous(fixes: DataFrame, cols: list[str], params: Params = DEFAULT) -> DataFrame:
    """Add prev_<c> for each c in `cols`: the value of the user's previous fix in
    (ts, seq) order, null for the user's first fix.  Keeps chunk_no."""
    df = _chunked(fixes, params)
    order = F.struct("ts", "seq")
    w = Window.partitionBy("user_id", "chunk_no").orderBy("ts", "seq")
    inner = df.withColumns({f"in_{c}": F.lag(c).over(w) for c in cols}).withColumn(
        "first_in_chunk", F.row_number().over(w) == 1)
    last = df.groupBy("user_id", "chunk_no").agg(
        F.max_by(F.struct(*cols), order).alias("last"))
    wu = Window.partitionBy("user_id").orderBy("chunk_no")
    before = last.select("user_id", "chunk_no", F.lag("last").over(wu).alias("before"))
    out = inner.join(before, ["user_id", "chunk_no"])
    return out.withColumns({
        f"prev_{c}": F.when(F.col("first_in_chunk"), F.col("before")[c]).otherwise(F.col(f"in_{c}"))
        for c in cols
    }).drop("before", "first_in_chunk", *[f"in_{c}" for c in cols])


def gap_counts(fixes: DataFrame, params: Params = DEFAULT, most_s: int = 600) -> tuple[DataFrame, DataFrame]:
    """How often each gap of 1 to `most_s` whole seconds lies between neighbouring fixes of a user, and fixes per user.

    Returns (user_id, gap, c) and (user_id, n); copies of a fix count once.  Each task reads one
    chunk in track order, so its memory does not grow with the table.
    """
    parts = saved(with_chunks(fixes.select("user_id", "seq", "ts"), params).mapInArrow(
        _chunk_gaps, "user_id long, chunk_no long, gap long, c long, first_s long, last_s long"), "gaps")
    chunks = parts.filter("gap IS NULL")
    before = F.lag("last_s").over(Window.partitionBy("user_id").orderBy("chunk_no"))
    between = chunks.select("user_id", (F.col("first_s") - before).alias("gap"), F.lit(1).cast("bigint").alias("c"))
    gaps = parts.select("user_id", "gap", "c").unionByName(between).filter(F.col("gap").between(1, most_s))
    return gaps.groupBy("user_id", "gap").agg(F.sum("c").alias("c")), chunks.groupBy("user_id").agg(F.sum("c").alias("n"))


def _chunk_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gaps within one partition in track order, then a row for each user with the number, first and last time of fixes."""
    batches = list(batches)
    if not sum(b.num_rows for b in batches):
        return
    rows = pa.Table.from_batches(batches).to_pandas()
    rows = rows[(rows[["user_id", "ts", "seq"]] != rows[["user_id", "ts", "seq"]].shift()).any(axis=1)]
    rows = rows.assign(s=rows["ts"] // 1_000_000)
    by_user = rows.groupby(["user_id", "chunk_no"])["s"]
    gaps = rows.assign(gap=by_user.diff()).dropna(subset="gap").astype({"gap": "int64"})
    found = gaps.groupby(["user_id", "chunk_no", "gap"]).size().reset_index(name="c")
    ends = by_user.agg(c="size", first_s="first", last_s="last").reset_index()
    schema = pa.schema([(c, pa.int64()) for c in ("user_id", "chunk_no", "gap", "c", "first_s", "last_s")])
    for part in (found.assign(first_s=None, last_s=None), ends.assign(gap=None)):
        yield from pa.Table.from_pandas(part[schema.names], schema, preserve_index=False).to_batches()


def running_count(df: DataFrame, flag: str, out: str) -> DataFrame:
    """out = number of rows with `flag` true among the user's rows up to and
    including this one, in (ts, seq) order.  `df` must carry chunk_no."""
    is_set = F.col(flag).cast("bigint")
    per_chunk = df.groupBy("user_id", "chunk_no").agg(F.sum(is_set).alias("n_set"))
    wu = Window.partitionBy("user_id").orderBy("chunk_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select("user_id", "chunk_no",
                               F.coalesce(F.sum("n_set").over(wu), F.lit(0)).alias("set_before"))
    wc = (Window.partitionBy("user_id", "chunk_no").orderBy("ts", "seq")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (df.withColumn("set_in_chunk", F.sum(is_set).over(wc))
            .join(offsets, ["user_id", "chunk_no"])
            .withColumn(out, F.col("set_before") + F.col("set_in_chunk"))
            .drop("set_before", "set_in_chunk"))


def step_speeds(fixes: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Distance, time and speed from each fix's previous fix of the same user."""
    df = with_previous(fixes, ["seq", "ts", "lat", "lon"], params)
    dt = F.unix_seconds("ts") - F.unix_seconds("prev_ts")
    dist = haversine_m("prev_lat", "prev_lon", "lat", "lon")
    return df.select(
        "seq", "user_id", "prev_seq", dist.alias("dist_m"), dt.alias("dt_s"),
        F.when(dt != 0, dist / dt).alias("speed_mps"))


def speed_outliers(steps: DataFrame, max_mps: float = 70.0) -> DataFrame:
    """Fixes reached from the previous fix at an impossible speed."""
    jump = (F.col("speed_mps") > max_mps) | ((F.col("dt_s") == 0) & (F.col("dist_m") > max_mps))
    return steps.filter(F.col("prev_seq").isNotNull() & jump).select(
        "seq", "user_id", "dist_m", "dt_s", "speed_mps")


def split_by_gap(fixes: DataFrame, gap_s: int = 1200, params: Params = DEFAULT) -> DataFrame:
    """Recording pieces: a new piece starts at the first fix and after every
    silence longer than `gap_s`."""
    df = with_previous(fixes, ["ts"], params)
    df = df.withColumn("starts", F.col("prev_ts").isNull()
                       | ((F.unix_seconds("ts") - F.unix_seconds("prev_ts")) > gap_s))
    df = running_count(df, "starts", "piece")
    order = F.struct("ts", "seq")
    return (df.groupBy("user_id", (F.col("piece") - 1).alias("piece_no"))
            .agg(F.min_by("seq", order).alias("first_seq"), F.max_by("seq", order).alias("last_seq"),
                 F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("n_fixes")))


def mode_run_fixes(fixes: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Labelled fixes with their run (user_id, run), whether they start it, and
    the step from the previous fix of the run (step_m, step_s; 0 at a start)."""
    df = fixes.withColumn("mode", normalise_tag("label"))
    df = with_previous(df, ["mode", "ts", "lat", "lon"], params)
    same = F.col("prev_mode").isNotNull() & (F.col("prev_mode") == F.col("mode"))
    df = df.withColumn("starts", F.col("mode").isNotNull() & ~F.coalesce(same, F.lit(False)))
    df = running_count(df, "starts", "run").filter(F.col("mode").isNotNull())
    return df.withColumns({
        "step_m": F.when(~F.col("starts"), haversine_m("prev_lat", "prev_lon", "lat", "lon")).otherwise(0.0),
        "step_s": F.when(~F.col("starts"), F.unix_seconds("ts") - F.unix_seconds("prev_ts")).otherwise(0),
    })


def mode_runs(fixes: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Maximal stretches of consecutive fixes with the same normalised label.
    Unlabelled fixes belong to no run and break runs."""
    df = mode_run_fixes(fixes, params)
    order = F.struct("ts", "seq")
    runs = (df.groupBy("user_id", "run")
            .agg(F.min_by("seq", order).alias("first_seq"), F.first("mode").alias("mode"),
                 F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("n_fixes"), F.sum("step_m").alias("length_m")))
    return runs.select("user_id", "first_seq", "mode", "start_ts", "end_ts", "n_fixes", "length_m",
                       (F.unix_seconds("end_ts") - F.unix_seconds("start_ts")).alias("duration_s"))


def daily_mobility(fixes: DataFrame, stays: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per user and UTC day: fixes, path length between same-day consecutive
    fixes, stays begun and their dwell."""
    df = with_previous(fixes, ["ts", "lat", "lon"], params).withColumn("day", F.to_date("ts"))
    same_day = F.col("prev_ts").isNotNull() & (F.to_date("prev_ts") == F.col("day"))
    step = F.when(same_day, haversine_m("prev_lat", "prev_lon", "lat", "lon")).otherwise(0.0)
    moves = df.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n_fixes"), F.sum(step).alias("path_m"))
    st = (stays.groupBy("user_id", F.to_date("arrival").alias("day"))
          .agg(F.count(F.lit(1)).alias("n_stays"), F.sum("dwell_s").alias("stay_s")))
    return (moves.join(st, ["user_id", "day"], "left")
            .select("user_id", "day", "n_fixes", "path_m",
                    F.coalesce("n_stays", F.lit(0)).alias("n_stays"),
                    F.coalesce("stay_s", F.lit(0)).cast("bigint").alias("stay_s")))


def day_tracks(fixes: DataFrame) -> DataFrame:
    """Per user and UTC day: the day's fixes as one array ordered by (ts, seq).

    A group is one user-day, so its size is bounded by a day of logging, not
    by how many fixes a user holds overall.  The list is built with partial
    aggregation (map-side), then sorted once per group; structs compare field
    by field, so sorting (ts, seq, lat, lon) orders by ts, then seq."""
    point = F.struct("ts", "seq", "lat", "lon")
    return (fixes.groupBy("user_id", F.to_date("ts").alias("day"))
            .agg(F.sort_array(F.collect_list(point)).alias("track"))
            .select("user_id", "day", F.size("track").cast("bigint").alias("n_fixes"), "track"))
