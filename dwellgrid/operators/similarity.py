"""Users with similar visits, found through random projections instead of all pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.operators.places import top_per_group
from dwellgrid.operators.ranking import rank_in_order

REGION = ["seed_x", "seed_y"]


def visit_codes(visits: DataFrame, tables: int) -> DataFrame:
    """Per user and table a 16-bit code: on which side of 16 random planes the user's visits lie.

    The smaller the angle between two users' visits, the more leading bits agree.  A
    region's part in each plane comes from a hash of the region, as an odd number from
    -15 to 15, so sums are whole numbers and do not depend on the order of rows.
    """
    dealt = visits.withColumn("table", F.explode(F.sequence(F.lit(0), F.lit(tables - 1)))).withColumn(
        "h", F.xxhash64("table", *REGION))
    sides = [F.sum(F.col("n_visits") * (2 * F.shiftright("h", 4 * k).bitwiseAND(F.lit(15)) - 15)).alias(f"side_{k}") for k in range(16)]
    code = reduce(lambda sum_, k: sum_ * 2 + (F.col(f"side_{k}") > 0).cast("int"), range(16), F.lit(0))
    return dealt.groupBy("user_id", "table").agg(*sides).select("user_id", "table", code.alias("code"))


def candidate_pairs(visits: DataFrame, tables: int, near: int) -> DataFrame:
    """Distinct pairs (a, b) of users who share a region and follow each other closely there.

    In each table a region's visitors stand in the order of their codes, and each meets
    the next ``near``.  So a region costs at most ``tables * near`` pairs for each visitor,
    and one with up to ``near`` visitors compares them all.
    """
    rows = visits.select("user_id", *REGION).join(visit_codes(visits, tables), "user_id")
    placed = rank_in_order(rows, "table", [F.asc(c) for c in (*REGION, "code", "user_id")], "place").withColumn(
        "block", F.floor(F.col("place") / near))
    key = ["table", *REGION, "block"]
    first = placed.select("table", *REGION, F.explode(F.array("block", F.col("block") + 1)).alias("block"),
                          F.col("user_id").alias("a"), F.col("place").alias("a_place"))
    second = placed.select(*key, F.col("user_id").alias("b"), F.col("place").alias("b_place"))
    return (first.join(second, key).where((F.col("b_place") - F.col("a_place")).between(1, near))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def similar_users(visits: DataFrame, k: int = 10, tables: int = 4, near: int = 24) -> DataFrame:
    """For each user up to ``k`` others with similar visits: user_id, other_id, similarity, sim_rank.

    ``visits`` holds user_id, seed_x, seed_y and n_visits, one row per user and region.
    The similarity is the exact cosine of two users' visits.  Some of the most similar
    users may be missing where regions have more than ``near`` visitors.
    """
    sizes = visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("regions"), F.sum(F.col("n_visits") * F.col("n_visits")).alias("norm"))
    of_a, of_b = (sizes.select(F.col("user_id").alias(s), F.struct("regions", "norm", F.col("user_id").alias("id")).alias(f"{s}_size"))
                  for s in "ab")
    # The visits of the user with fewer regions look for those of the other.
    pairs = candidate_pairs(visits, tables, near).join(of_a, "a").join(of_b, "b").select(
        F.least("a_size", "b_size").alias("few"), F.greatest("a_size", "b_size").alias("many"))
    shared = (pairs.withColumn("user_id", F.col("few.id")).join(visits.select("user_id", *REGION, "n_visits"), "user_id")
              .withColumn("user_id", F.col("many.id"))
              .join(visits.select("user_id", *REGION, F.col("n_visits").alias("n_other")), ["user_id", *REGION]))
    cosine = F.col("dot") / F.sqrt(F.col("few.norm").cast("double") * F.col("many.norm"))
    scored = (shared.groupBy("few", "many").agg(F.sum(F.col("n_visits") * F.col("n_other")).alias("dot"))
              .select("few.id", F.col("many.id").alias("other"), F.least(cosine, F.lit(1.0)).alias("similarity")))
    both = scored.select(F.explode(F.array(F.struct(F.col("id").alias("user_id"), F.col("other").alias("other_id")),
                                           F.struct(F.col("other").alias("user_id"), F.col("id").alias("other_id")))).alias("p"),
                         "similarity").select("p.*", "similarity")
    top = top_per_group(both, "user_id", [F.desc("similarity"), F.asc("other_id")], k, "sim_rank")
    return top.withColumn("sim_rank", F.col("sim_rank").cast("int"))
