"""Stay points on the world grid: cells, their counts, scopes, ranks and neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.grid import band_scope, cell_x, cell_y, hash_scope, wrap_offsets
from dwellgrid.params import GRID_COLS, GRID_ROWS

SCOPE_MODES = ("one", "bands", "hash")

def cell_order() -> list:
    """Visiting order of cells: densest first, ties by (x, y)."""
    return [F.desc("n_stays"), F.asc("cell_x"), F.asc("cell_y")]


def with_cells(df: DataFrame, lat="lat", lon="lon") -> DataFrame:
    """Add cell_x, cell_y of each row's position."""
    return df.withColumns({"cell_x": cell_x(lon), "cell_y": cell_y(lat)})


def cell_counts(stays: DataFrame) -> DataFrame:
    """One row per occupied cell: n_stays (stay points, not users), sum_lat, sum_lon.
    A count and two sums, so the shuffle carries partial aggregates only."""
    return (with_cells(stays).groupBy("cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("n_stays"), F.sum("lat").alias("sum_lat"),
                 F.sum("lon").alias("sum_lon")))


def with_scope(cells: DataFrame, scopes: str = "bands", n: int = 4) -> DataFrame:
    """Add scope_id: the part of the world a cell is clustered in.

    one: a single scope 0; bands: `n` latitude bands; hash: `n` hash buckets.
    """
    if scopes == "one":
        return cells.withColumn("scope_id", F.lit(0).cast("bigint"))
    if scopes == "bands":
        return cells.withColumn("scope_id", band_scope("cell_y", n))
    if scopes == "hash":
        return cells.withColumn("scope_id", hash_scope("cell_x", "cell_y", n))
    raise ValueError(f"unknown scope mode {scopes!r}; expected one of {SCOPE_MODES}")


def rank_cells(scoped: DataFrame) -> DataFrame:
    """cell_rank: position from 1 within the scope, densest first, ties by (x, y).
    Computed with a distributed range sort, not a window per scope."""
    from dwellgrid.operators.ranking import rank_in_order
    return rank_in_order(scoped, "scope_id", cell_order(), "cell_rank")


def grid_neighbours(scoped: DataFrame) -> DataFrame:
    """Ordered pairs (a, b) of cells in the same scope where b lies in the 3x3
    block of a under the grid's wrap rule (see functions.grid.is_grid_neighbour).

    Written as an equi-join: each cell emits the nine keys of its block, which
    are joined to the occupied cells, so no pair is ever tested by a theta join.
    """
    xs = F.array(*wrap_offsets(F.col("cell_x"), GRID_COLS))
    ys = F.array(*wrap_offsets(F.col("cell_y"), GRID_ROWS))
    probes = (scoped.select("scope_id", "cell_x", "cell_y",
                            F.explode(xs).alias("nb_x"), ys.alias("ys"))
              .select("scope_id", "cell_x", "cell_y", "nb_x", F.explode("ys").alias("nb_y")))
    targets = scoped.select("scope_id", F.col("cell_x").alias("nb_x"), F.col("cell_y").alias("nb_y"))
    return probes.join(targets, ["scope_id", "nb_x", "nb_y"]).select(
        "scope_id", "cell_x", "cell_y", "nb_x", "nb_y")


def symmetric_neighbours(scoped: DataFrame) -> DataFrame:
    """Pairs (a, b), a != b, of cells in the same scope with b.x = (a.x + i) mod
    (cols + 1) taken non-negative and b.y = a.y + j, i, j in -1..1 (y does not
    wrap).  This relation is symmetric, as the exclusive rule needs."""
    xs = F.array(*[F.pmod(F.col("cell_x") + d, F.lit(GRID_COLS + 1)) for d in (-1, 0, 1)])
    ys = F.array(*[F.col("cell_y") + d for d in (-1, 0, 1)])
    probes = (scoped.select("scope_id", "cell_x", "cell_y", F.explode(xs).alias("nb_x"), ys.alias("ys"))
              .select("scope_id", "cell_x", "cell_y", "nb_x", F.explode("ys").alias("nb_y")))
    targets = scoped.select("scope_id", F.col("cell_x").alias("nb_x"), F.col("cell_y").alias("nb_y"))
    return (probes.join(targets, ["scope_id", "nb_x", "nb_y"])
            .filter((F.col("cell_x") != F.col("nb_x")) | (F.col("cell_y") != F.col("nb_y")))
            .select("scope_id", "cell_x", "cell_y", "nb_x", "nb_y"))


def fix_cell_density(fixes: DataFrame) -> DataFrame:
    """Valid fixes and distinct users per occupied grid cell."""
    return (with_cells(fixes).groupBy("cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("n_fixes"),
                 F.countDistinct("user_id").alias("n_users")))
