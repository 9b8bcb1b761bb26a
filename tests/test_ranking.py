"""Distributed ranks and running maxima equal their one-task window forms."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from dwellgrid.operators.ranking import rank_in_order, running_max_by_block


def test_rank_and_running_max_match_windows(spark):
    rng = np.random.default_rng(11)
    # Made-up cells: few distinct counts so ties are broken by (x, y).
    rows = [(int(g), int(x), int(y), int(rng.integers(1, 4)), bool(rng.random() < 0.2))
            for g, x, y in zip(rng.integers(0, 3, 3000), rng.integers(0, 200, 3000), rng.integers(0, 200, 3000))]
    df = spark.createDataFrame(rows, "g long, x long, y long, n long, flag boolean").dropDuplicates(["g", "x", "y"])
    order = [F.desc("n"), F.asc("x"), F.asc("y")]
    got = rank_in_order(df.repartition(7), "g", order, "r")
    got = running_max_by_block(got, "g", "r", F.when(F.col("flag"), F.col("r")), "m", block=37)
    w = Window.partitionBy("g").orderBy(*order)
    want = (df.withColumn("r", F.row_number().over(w))
            .withColumn("m", F.max(F.when(F.col("flag"), F.col("r"))).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    a = sorted(tuple(r) for r in got.select("g", "x", "y", "r", "m").collect())
    b = sorted(tuple(r) for r in want.select("g", "x", "y", "r", "m").collect())
    assert a == b
