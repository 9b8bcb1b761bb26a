"""Dense positions and running maxima in a global order, without a one-task window.

A window partitioned only by a coarse key (a latitude band, or one world
scope) sorts all of that key's rows in one task.  These helpers do the same
work in parallel:

* ``rank_in_order``: a range-partitioned sort; each row's index inside its
  partition comes from ``monotonically_increasing_id`` (partition id in the
  high bits, position in the low bits), and each partition's offset within its
  group from a small table of one row per (partition, group).
* ``running_max_by_block``: a window per block of consecutive ranks, plus the
  maximum of all earlier blocks from a table of one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def rank_in_order(df: DataFrame, group: str, order: list[Column], out: str = "rank") -> DataFrame:
    """Add `out`: the 1-based position of each row within its `group` when
    rows are sorted by `order` (which must be a total order within a group)."""
    s = (df.repartitionByRange(F.col(group), *order)
         .sortWithinPartitions(F.col(group), *order)
         .withColumn("_mid", F.monotonically_increasing_id()))
    s = s.withColumns({"_pid": F.shiftright("_mid", _LOW_BITS),
                       "_idx": F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))})
    s = s.checkpoint(eager=True)  # fixes the ids even if a task is re-run
    parts = s.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (partition, group).  Range partitioning gives each partition
    # a contiguous run of groups, so there are at most partitions + groups - 1
    # rows; groups are the clustering scopes (a parameter), never data-sized.
    offsets = parts.select("_pid", group, "_first",
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    return (s.join(F.broadcast(offsets), ["_pid", group])
            .withColumn(out, (F.col("_before") + F.col("_idx") - F.col("_first") + 1).cast("bigint"))
            .drop("_mid", "_pid", "_idx", "_first", "_before"))


def running_max_by_block(df: DataFrame, group: str, rank: str, value: Column, out: str,
                         block: int = 4096) -> DataFrame:
    """Add `out`: the maximum of `value` over the rows of the group with rank
    up to this row's (nulls ignored)."""
    b = F.floor((F.col(rank) - 1) / F.lit(block))
    d = df.withColumns({"_blk": b, "_v": value})
    w_in = (Window.partitionBy(group, "_blk").orderBy(rank)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_block = d.groupBy(group, "_blk").agg(F.max("_v").alias("_bmax"))
    w_blocks = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(group, "_blk", F.max("_bmax").over(w_blocks).alias("_carry"))
    return (d.withColumn("_in", F.max("_v").over(w_in))
            .join(carry, [group, "_blk"])
            .withColumn(out, F.greatest("_in", "_carry"))
            .drop("_blk", "_v", "_in", "_carry"))
