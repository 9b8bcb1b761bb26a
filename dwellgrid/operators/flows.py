"""Long-run visits of a walk that follows moves between regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.session import checkpoint_root

STEPS = 8  # of the walk between two checkpoints


def flow_rank(regions: DataFrame, moves: DataFrame, follow: float = 0.85, error: float = 4e-4) -> DataFrame:
    """The share of steps that an endless walk spends in each region: seed_x, seed_y, score.

    With probability ``follow`` a step takes a move out of the present region, in
    proportion to ``n_transitions``; otherwise, and where no move leads out, it goes
    to any region, all equally likely.  Each score is within the relative ``error``.

    Jumps reach all regions alike.  So scores are in proportion to how many walkers
    pass when one starts in each region and none jumps.  These numbers only grow from
    step to step, by less each time, which bounds what is still to come.
    """
    checkpoint_root(regions.sparkSession)
    start = regions.select("seed_x", "seed_y", F.lit(1.0).alias("score")).checkpoint()
    n = moves.groupBy("from_seed_x", "from_seed_y").agg(F.sum("n_transitions").alias("n_out"))
    shares = moves.join(n, ["from_seed_x", "from_seed_y"]).select(
        F.col("from_seed_x").alias("seed_x"), F.col("from_seed_y").alias("seed_y"), "to_seed_x", "to_seed_y",
        (follow * F.col("n_transitions") / F.col("n_out")).alias("share")).checkpoint()
    passed, total = start, start.count()
    while total:
        for _ in range(STEPS):
            arriving = passed.join(shares, ["seed_x", "seed_y"]).select(
                F.col("to_seed_x").alias("seed_x"), F.col("to_seed_y").alias("seed_y"), (F.col("score") * F.col("share")).alias("score"))
            passed = start.unionByName(arriving).groupBy("seed_x", "seed_y").agg(F.sum("score").alias("score"))
        passed = passed.checkpoint()
        before, total = total, passed.agg(F.sum("score")).first()[0]
        if (total - before) / STEPS * follow / (1 - follow) <= error:
            break
    return passed.withColumn("score", F.col("score") / F.lit(float(total or 1)))
