"""Jobs built on the mined stays and regions: mobility, places, quality, towns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.functions.geo import haversine_m
from dwellgrid.operators import encounters as encounters_op
from dwellgrid.operators import places as places_op
from dwellgrid.operators import regions as regions_op
from dwellgrid.operators import tracks as tracks_op
from dwellgrid.operators.cells import with_cells
from dwellgrid.operators.fixes import field_problems
from dwellgrid.operators.flows import flow_rank
from dwellgrid.operators.similarity import similar_users
from dwellgrid.plans.context import Run


# ---------------------------------------------------------------- stays and regions

def _visits(run: Run) -> DataFrame:
    m = run.exclusive_membership().filter(F.col("seed_x").isNotNull())
    return m.groupBy("user_id", "seed_x", "seed_y").agg(
        F.count(F.lit(1)).alias("n_visits"), F.sum("dwell_s").alias("dwell_s"),
        F.min("arrival").alias("first_arrival"), F.max("leave").alias("last_leave"))


def user_region_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user-by-region matrix: visits and dwell per user and exclusive region."""
    return _visits(Run(spark, data_dir))


def _popularity(run: Run) -> DataFrame:
    regions = run.regions("exclusive", "one").select("seed_x", "seed_y", "lat", "lon")
    per = _visits(run).groupBy("seed_x", "seed_y").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n_visits").alias("n_visits"),
        F.sum("dwell_s").alias("dwell_s"))
    return regions.join(per, ["seed_x", "seed_y"], "left").select(
        "seed_x", "seed_y", "lat", "lon",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_users", "n_visits", "dwell_s")])


def region_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, visits and dwell of every kept exclusive region."""
    return _popularity(Run(spark, data_dir))


def top_regions_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most visited exclusive regions of each town (a top-k report)."""
    run = Run(spark, data_dir)
    in_town = places_op.in_towns(_popularity(run), run.towns())
    top = places_op.top_per_group(
        in_town, "town_id",
        [F.desc("n_users"), F.desc("n_visits"), F.asc("seed_x"), F.asc("seed_y")], 10, "region_rank")
    return top.select("town_id", F.col("region_rank").cast("int"), "seed_x", "seed_y", "n_users", "n_visits")


def _trips(run: Run) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy("arrival")
    s = run.stays().select("user_id", "arrival", "leave", "lat", "lon")
    nxt = s.select("user_id", "arrival", "leave", "lat", "lon",
                   *[F.lead(c).over(w).alias(f"next_{c}") for c in ("arrival", "lat", "lon")])
    return nxt.filter(F.col("next_arrival").isNotNull()).select(
        "user_id", F.col("arrival").alias("from_arrival"), F.col("next_arrival").alias("to_arrival"),
        F.col("leave").alias("depart"), F.col("next_arrival").alias("arrive"),
        (F.unix_seconds("next_arrival") - F.unix_seconds("leave")).alias("travel_s"),
        haversine_m("lat", "lon", "next_lat", "next_lon").alias("dist_m"))


def trips_between_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each move between two consecutive stays of a user.

    The window runs over a user's stays, which number at most a few per hour
    of the track, not over its fixes."""
    return _trips(Run(spark, data_dir))


def region_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows between different exclusive regions on consecutive stays."""
    return _region_moves(Run(spark, data_dir))


def _region_moves(run: Run) -> DataFrame:
    m = run.exclusive_membership().select("user_id", "arrival", "seed_x", "seed_y")
    t = (_trips(run)
         .join(m.withColumnsRenamed({"arrival": "from_arrival", "seed_x": "from_seed_x", "seed_y": "from_seed_y"}),
               ["user_id", "from_arrival"])
         .join(m.withColumnsRenamed({"arrival": "to_arrival", "seed_x": "to_seed_x", "seed_y": "to_seed_y"}),
               ["user_id", "to_arrival"]))
    t = t.filter(F.col("from_seed_x").isNotNull() & F.col("to_seed_x").isNotNull()
                 & ((F.col("from_seed_x") != F.col("to_seed_x")) | (F.col("from_seed_y") != F.col("to_seed_y"))))
    return t.groupBy("from_seed_x", "from_seed_y", "to_seed_x", "to_seed_y").agg(
        F.count(F.lit(1)).alias("n_transitions"), F.countDistinct("user_id").alias("n_users"))


def region_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive regions by how much travel leads to them, directly or through others."""
    run = Run(spark, data_dir)
    return flow_rank(run.regions("exclusive", "one").select("seed_x", "seed_y"), _region_moves(run))


def home_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each participant's likely home: the cell where their logger was on most nights, 22:00 to 06:00 town time."""
    run = Run(spark, data_dir)
    people = run.table("participants").join(run.towns(), "town_id").select("user_id", "utc_offset_min")
    fixes = (with_cells(run.fixes.select("user_id", "ts", "lat", "lon")).join(people, "user_id")
             .withColumn("local", F.timestamp_add("MINUTE", F.col("utc_offset_min"), F.col("ts")))
             .where((F.hour("local") >= 22) | (F.hour("local") < 6)))
    # Two hours on, a whole night lies on one date.
    nights = fixes.groupBy("user_id", "cell_x", "cell_y", F.to_date(F.col("local") + F.expr("INTERVAL 2 HOURS")).alias("night")).agg(
        F.count(F.lit(1)).alias("n_fixes"))
    cells = nights.groupBy("user_id", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n_nights"), F.sum("n_fixes").alias("n_fixes"))
    homes = cells.groupBy("user_id").agg(F.max(F.struct(
        "n_nights", "n_fixes", (-F.col("cell_x")).alias("west"), (-F.col("cell_y")).alias("north"))).alias("home"))
    logged = nights.select("user_id", "night").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("nights_logged"))
    return homes.join(logged, "user_id").select(
        "user_id", (-F.col("home.west")).alias("cell_x"), (-F.col("home.north")).alias("cell_y"), "home.n_nights", "nights_logged")


def region_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay regions of each calendar year: which are new, which last and which are abandoned."""
    run = Run(spark, data_dir)
    return regions_op.region_turnover(run.stays(), run.params)


def user_similarity_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user about the ten users with the most similar region visits."""
    return similar_users(_visits(Run(spark, data_dir)).select("user_id", "seed_x", "seed_y", "n_visits").checkpoint(eager=True))


def encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """When two users were within 200 m and a minute of each other; a fix at 0, 0 is a logger without a position."""
    fixes = Run(spark, data_dir).fixes
    return encounters_op.encounters(fixes.where((F.col("lat") != 0) | (F.col("lon") != 0)))


def stay_start_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay counts by UTC weekday (1 Monday) and hour of arrival."""
    s = Run(spark, data_dir).stays()
    weekday = ((F.dayofweek("arrival") + 5) % 7 + 1).cast("int")
    return s.groupBy(weekday.alias("weekday"), F.hour("arrival").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_stays"), F.countDistinct("user_id").alias("n_users"),
        F.avg("dwell_s").alias("mean_dwell_s"))


def radius_of_gyration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each user's stay points around their mean position."""
    s = Run(spark, data_dir).stays()
    centre = s.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_stays"),
                                      F.avg("lat").alias("centre_lat"), F.avg("lon").alias("centre_lon"))
    d2 = (s.join(centre, "user_id")
          .withColumn("d2", F.pow(haversine_m("lat", "lon", "centre_lat", "centre_lon"), 2)))
    return (d2.groupBy("user_id", "n_stays", "centre_lat", "centre_lon")
            .agg(F.sqrt(F.avg("d2")).alias("rog_m"))
            .select("user_id", "n_stays", "centre_lat", "centre_lon", "rog_m"))


def region_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footprints of the banded regions whose centre lies in a town's box."""
    run = Run(spark, data_dir)
    regions = run.regions("last_seed", "bands")
    in_town = places_op.in_towns(regions.select("scope_id", "seed_x", "seed_y", "lat", "lon"), run.towns())
    fp = places_op.region_boxes(in_town, ["town_id", "scope_id", "seed_x", "seed_y"])
    return fp.select("town_id", "scope_id", "seed_x", "seed_y", "min_lon", "min_lat", "max_lon", "max_lat")


# ---------------------------------------------------------------- places and notes

def dedupe_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical id per place entered more than once."""
    run = Run(spark, data_dir)
    return places_op.dedupe_pois(run.table("pois"))


def _candidates(run: Run) -> DataFrame:
    pois = run.table("pois")
    return places_op.canonical_pois(pois, places_op.dedupe_pois(pois).checkpoint(eager=True))


def region_poi_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical POIs per category inside each exclusive region's footprint."""
    run = Run(spark, data_dir)
    return places_op.region_poi_profile(run.regions("exclusive", "one"), _candidates(run))


def nearest_poi_per_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest canonical POI within 100 m of each stay centroid."""
    run = Run(spark, data_dir)
    return places_op.nearest_poi(run.stays(), _candidates(run))


def clean_activity_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return places_op.clean_notes(Run(spark, data_dir).table("activity_notes"))


def region_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region-by-activity matrix of the notes inside exclusive regions."""
    run = Run(spark, data_dir)
    notes = places_op.clean_notes(run.table("activity_notes"))
    return places_op.region_activity_profile(run.regions("exclusive", "one"), notes)


def notes_at_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Run(spark, data_dir)
    notes = places_op.clean_notes(run.table("activity_notes"))
    return places_op.notes_at_stays(notes, run.stays())


def fixes_in_town_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid fixes clipped to the town boxes, one row per fix and holding town."""
    run = Run(spark, data_dir)
    return places_op.in_towns(run.fixes.select("seq", "user_id", "ts", "lat", "lon"), run.towns())


def town_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants, fixes, stays and exclusive regions per town."""
    run = Run(spark, data_dir)
    towns = run.towns()
    parts = run.table("participants").groupBy("town_id").agg(F.count(F.lit(1)).alias("n_participants"))
    fixes = places_op.in_towns(run.fixes.select("seq", "lat", "lon"), towns).groupBy("town_id").agg(
        F.count(F.lit(1)).alias("n_fixes"))
    stays = places_op.in_towns(run.stays().select("lat", "lon"), towns).groupBy("town_id").agg(
        F.count(F.lit(1)).alias("n_stays"))
    regions = places_op.in_towns(run.regions("exclusive", "one").select("lat", "lon"), towns).groupBy(
        "town_id").agg(F.count(F.lit(1)).alias("n_regions"))
    out = towns.select("town_id", "name")
    for part in (parts, fixes, stays, regions):
        out = out.join(part, "town_id", "left")
    return out.select("town_id", "name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                           for c in ("n_participants", "n_fixes", "n_stays", "n_regions")])


# ---------------------------------------------------------------- users and quality

def orphan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with valid fixes but no participant row, and the reverse."""
    run = Run(spark, data_dir)
    fx = run.fixes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_fixes"))
    p = run.table("participants").select("user_id", F.lit(True).alias("registered"))
    both = fx.join(p, "user_id", "full")
    return both.filter(F.col("n_fixes").isNull() | F.col("registered").isNull()).select(
        "user_id", F.when(F.col("registered").isNull(), "no_participant").otherwise("no_fixes").alias("side"),
        F.coalesce("n_fixes", F.lit(0)).cast("bigint").alias("n_fixes"))


def device_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated sampling interval against the lower median of logged gaps.

    The median is exact: gaps are whole seconds from 1 to 600, so each user has
    at most 600 distinct values, counted and accumulated in a small window."""
    run = Run(spark, data_dir)
    hist, n_fixes = tracks_op.gap_counts(run.valid, run.params)
    w = Window.partitionBy("user_id").orderBy("gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wt = Window.partitionBy("user_id")
    hist = hist.withColumns({"cum": F.sum("c").over(w), "tot": F.sum("c").over(wt)})
    med = (hist.filter(F.col("cum") * 2 >= F.col("tot")).groupBy("user_id")
           .agg(F.min("gap").alias("observed_s"), F.first("tot").alias("n_gaps")))
    p = run.table("participants").select("user_id", "device", "sampling_s")
    out = (p.join(n_fixes.filter(F.col("n") >= 2), "user_id").join(med, "user_id", "left"))
    return out.select(
        "user_id", "device", "sampling_s", F.coalesce("n_gaps", F.lit(0)).cast("bigint").alias("n_gaps"),
        F.col("observed_s").cast("bigint").alias("observed_s"),
        (F.col("observed_s") != F.col("sampling_s")).alias("mismatch"))


def fix_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of problem in the raw fixes (seven rows)."""
    run = Run(spark, data_dir)
    p = field_problems(run.raw)
    fields = ("bad_time", "bad_lat", "bad_lon", "bad_user")
    # Copies share their seq, so one grouping by it serves all distinct counts.
    lines = p.groupBy("seq").agg(
        *[F.sum(F.col(k).cast("bigint")).alias(k) for k in fields], (F.count(F.lit(1)) - 1).alias("repeated"),
        F.max((F.col("valid") & ((F.abs("lat") > 90) | (F.abs("lon") > 180))).cast("int")).alias("out_of_range"),
        F.max((F.col("valid") & (F.col("lat") == 0) & (F.col("lon") == 0)).cast("int")).alias("zero_position"))
    counts = lines.agg(*[F.sum(k).alias(k) for k in (*fields, "repeated", "out_of_range", "zero_position")])
    kinds = ["bad_time", "bad_lat", "bad_lon", "bad_user", "repeated", "out_of_range", "zero_position"]
    stack = "stack(7, " + ", ".join(f"'{k}', cast(coalesce({k}, 0) as bigint)" for k in kinds) + ") as (kind, n_rows)"
    return counts.selectExpr(stack)


def sample_user_tracks(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable sample of users (each kept with probability `fraction`,
    decided by a hash of the id and seed) with their complete valid tracks."""
    run = Run(spark, data_dir)
    bucket = F.pmod(F.xxhash64(F.col("user_id"), F.lit(seed)), F.lit(1_000_000))
    # Filter before copies are removed, so that only the sample is shuffled.
    sample = run.valid.filter(bucket < int(fraction * 1_000_000)).dropDuplicates(["seq"])
    return sample.select("seq", "user_id", "ts", "lat", "lon", "label")


# ---------------------------------------------------------------- track steps

def step_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Run(spark, data_dir)
    return tracks_op.step_speeds(run.fixes, run.params)


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Run(spark, data_dir)
    return tracks_op.speed_outliers(tracks_op.step_speeds(run.fixes, run.params))


def tracks_split_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Run(spark, data_dir)
    return tracks_op.split_by_gap(run.fixes, 1200, run.params)


def user_trajectory_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's valid fixes per UTC day as one time-ordered array: the
    trajectory form map layers and replays read, cut by day so that no single
    row or task has to hold a user's whole history."""
    run = Run(spark, data_dir)
    return tracks_op.day_tracks(run.fixes)


def transport_mode_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Run(spark, data_dir)
    return tracks_op.mode_runs(run.fixes, run.params)


def user_daily_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Run(spark, data_dir)
    return tracks_op.daily_mobility(run.fixes, run.stays(), run.params)
