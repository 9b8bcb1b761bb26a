"""Jobs of the mining chain itself: fixes, stay points, grid cells and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.operators import cells as cells_op
from dwellgrid.operators import regions as regions_op
from dwellgrid.operators.fixes import FIX_COLUMNS, rejected_fixes
from dwellgrid.operators.stays import STAY_COLUMNS, stay_points as stay_points_op, trajectory_segments as segments_op
from dwellgrid.plans.context import Run
from dwellgrid.session import scratch_path


# ---------------------------------------------------------------- fixes

def parse_fixes(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed valid fixes, one per seq.  Invalid rows, with the fields that
    failed, are written to `quarantine_dir` (a new folder under the checkpoint
    root when not given)."""
    run = Run(spark, data_dir)
    rejected_fixes(run.raw).write.mode("overwrite").parquet(
        quarantine_dir or scratch_path(spark, "quarantine"))
    return run.fixes.select(*FIX_COLUMNS)


def user_id_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest valid user id plus one (numeric, never textual); null when none."""
    run = Run(spark, data_dir)
    return run.valid.agg((F.max("user_id") + 1).alias("user_id_span"))


# ---------------------------------------------------------------- stay points

def stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays within 200 m for at least 20 minutes, the exit fix counted in."""
    return Run(spark, data_dir).stays("include").select(*STAY_COLUMNS)


def stay_points_exclude_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays under the documented rule: the exit fix anchors the next segment."""
    return Run(spark, data_dir).stays("exclude").select(*STAY_COLUMNS)


def trajectory_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid fix labelled with its segment, before the dwell test."""
    run = Run(spark, data_dir)
    return segments_op(run.valid, run.params)


def stay_points_by_user_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user mode: stays of every user id from 0 to the numeric maximum.

    Each user's stays depend on that user's fixes alone, so the union over
    ids 0..max is one grouped computation restricted to that id range.
    """
    run = Run(spark, data_dir)
    span = run.valid.agg(F.max("user_id").alias("hi"))
    fixes = run.valid.join(F.broadcast(span), (F.col("user_id") >= 0) & (F.col("user_id") <= F.col("hi"))).drop("hi")
    return stay_points_op(fixes, "include", run.params).select(*STAY_COLUMNS)


# ---------------------------------------------------------------- grid

def stay_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return Run(spark, data_dir).stay_cells().select("user_id", "arrival", "cell_x", "cell_y")


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Run(spark, data_dir).counts().select("cell_x", "cell_y", "n_stays", "sum_lat", "sum_lon")


def cell_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return Run(spark, data_dir).scoped("bands").select("cell_x", "cell_y", "n_stays", "scope_id")


def rank_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells_op.rank_cells(Run(spark, data_dir).scoped("bands")).select(
        "scope_id", "cell_x", "cell_y", "n_stays", "cell_rank")


def cell_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells_op.grid_neighbours(Run(spark, data_dir).scoped("bands"))


def fix_cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells_op.fix_cell_density(Run(spark, data_dir).fixes)


# ---------------------------------------------------------------- regions

REGION_COLUMNS = ["scope_id", "seed_x", "seed_y", "lat", "lon", "n_cells", "n_stays", "neighbour_ratio"]


def region_cells_last_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Run(spark, data_dir).region_cells("last_seed", "bands")


def region_cells_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Run(spark, data_dir).region_cells("exclusive", "one").select("seed_x", "seed_y", "cell_x", "cell_y")


def stay_regions_banded(spark: SparkSession, data_dir: str) -> DataFrame:
    return Run(spark, data_dir).regions("last_seed", "bands").select(*REGION_COLUMNS)


def stay_regions_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return Run(spark, data_dir).regions("last_seed", "one").select(*REGION_COLUMNS)


def stay_regions_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Run(spark, data_dir).regions("last_seed", "hash").select(*REGION_COLUMNS)


def stay_regions_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Run(spark, data_dir).regions("exclusive", "one").select(*REGION_COLUMNS[1:])


def region_members(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Run(spark, data_dir)
    return regions_op.region_members(run.stay_cells(), run.region_cells("last_seed", "bands"),
                                     run.regions("last_seed", "bands"))


def exclusive_stay_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return Run(spark, data_dir).exclusive_membership().select("user_id", "arrival", "seed_x", "seed_y")


def mean_neighbour_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions_op.mean_neighbour_ratio(Run(spark, data_dir).regions("last_seed", "bands"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's printed figures as one row."""
    run = Run(spark, data_dir)
    n_stays = run.stays().agg(F.count(F.lit(1)).alias("n_stay_points"))
    regions = run.regions("last_seed", "bands").agg(
        F.count(F.lit(1)).alias("n_stay_regions"), F.avg("neighbour_ratio").alias("mean_neighbour_ratio"))
    return n_stays.crossJoin(regions)


def region_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions_op.region_footprints(Run(spark, data_dir).regions("last_seed", "bands"))


def region_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Run(spark, data_dir)
    return regions_op.region_overlaps(run.region_cells("last_seed", "bands"),
                                      run.regions("last_seed", "bands"), run.counts())


def region_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region count, stays covered and mean fill ratio for both rules and all
    three scope modes (six rows)."""
    run = Run(spark, data_dir)
    parts = []
    for rule in ("last_seed", "exclusive"):
        for scopes, label in (("one", "one"), ("bands", "bands4"), ("hash", "hash4")):
            r = run.regions(rule, scopes)
            parts.append(r.agg(F.count(F.lit(1)).alias("n_regions"),
                               F.coalesce(F.sum("n_stays"), F.lit(0)).cast("bigint").alias("stays_covered"),
                               F.avg("neighbour_ratio").alias("mean_neighbour_ratio"))
                         .select(F.lit(rule).alias("rule"), F.lit(label).alias("scopes"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
