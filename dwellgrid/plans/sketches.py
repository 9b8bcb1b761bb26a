"""Approximate summaries with stated error, computed in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.operators.cells import with_cells
from dwellgrid.plans.context import Run


def approx_distinct_users_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct users per grid cell (1% relative standard
    deviation).  A sketch grows with its users, so the many cells with few stay small."""
    run = Run(spark, data_dir)
    return (with_cells(run.valid).groupBy("cell_x", "cell_y")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).alias("n_users_est")))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of dwell per exclusive region from a
    mergeable quantile sketch (rank error 1/10000 of n)."""
    run = Run(spark, data_dir)
    m = run.exclusive_membership().filter(F.col("seed_x").isNotNull())
    q = F.percentile_approx("dwell_s", [0.5, 0.9], 10000)
    return (m.groupBy("seed_x", "seed_y")
            .agg(F.count(F.lit(1)).alias("n_stays"), q.alias("q"))
            .select("seed_x", "seed_y", "n_stays", F.col("q")[0].cast("bigint").alias("dwell_p50"),
                    F.col("q")[1].cast("bigint").alias("dwell_p90")))


def approx_busiest_cells(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k cells with the most fixes: counts are combined map-side and the top
    k taken without a full sort (a top-k report)."""
    run = Run(spark, data_dir)
    counts = with_cells(run.fixes).groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n_fixes_est"))
    return counts.orderBy(F.desc("n_fixes_est"), "cell_x", "cell_y").limit(k)
