"""Stay regions: clustering dense neighbouring cells around seed cells.

Two rules are supported.

``last_seed``: cells are visited densest first; a cell seeds a region unless it
neighbours the most recent seed, and a seed's region is every occupied cell of
its 3x3 block, so regions may overlap.  The visit looks serial but splits: a
seed can make at most the other cells of its block skip, so the latest seed
before any cell is among the ten cells ranked just before it.  A cell that
neighbours none of those ten is certainly a seed; such cells cut the
ranked cells into short independent runs, which are resolved with a JVM-side
``aggregate`` over each run.

``exclusive``: the densest unused cell seeds, and it and its unused neighbours
become used.  This is the lexicographically first maximal independent set of
the (symmetric) neighbour graph under the density order, computed in parallel
rounds (after Blelloch, Fineman and Shun, SPAA 2012).  A round settles every
square of the grid as far as the cells around it allow.  After the last round
each cell goes to its best adjacent seed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.geo import footprint_columns
from dwellgrid.functions.grid import is_grid_neighbour
from dwellgrid.operators.cells import grid_neighbours, rank_cells, symmetric_neighbours, with_cells
from dwellgrid.operators.ranking import running_max_by_block
from dwellgrid.params import DEFAULT, GRID_COLS, Params
from dwellgrid.session import checkpoint_root

RULES = ("last_seed", "exclusive")

_SEED_T = "array<struct<x:bigint,y:bigint>>"


def last_seed_seeds(scoped: DataFrame) -> DataFrame:
    """Seeds of the last_seed rule: scope_id, seed_x, seed_y.

    Ranks come from a distributed sort; the "certain seed" test is an
    equi-join of each cell with the ten cells ranked just before it; run ids are
    a running maximum computed block by block.  No step sorts a whole scope in
    one task.
    """
    ranked = rank_cells(scoped.select("scope_id", "cell_x", "cell_y", "n_stays")).checkpoint(eager=True)
    # The latest seed is among the ten cells ranked just before: a seed makes at
    # most the other cells of its 3x3 block skip (nine at the grid's last column).
    probes = ranked.select("scope_id", "cell_rank", "cell_x", "cell_y",
                           F.explode(F.sequence(F.lit(1), F.lit(10))).alias("k"))
    probes = probes.withColumn("prev_rank", F.col("cell_rank") - F.col("k"))
    prev = ranked.select("scope_id", F.col("cell_rank").alias("prev_rank"),
                         F.col("cell_x").alias("px"), F.col("cell_y").alias("py"))
    near = (probes.join(prev, ["scope_id", "prev_rank"])
            .filter(is_grid_neighbour("px", "py", "cell_x", "cell_y"))
            .select("scope_id", "cell_rank").distinct().withColumn("near", F.lit(True)))
    flagged = ranked.join(near, ["scope_id", "cell_rank"], "left")
    runs = running_max_by_block(flagged, "scope_id", "cell_rank",
                                F.when(F.col("near").isNull(), F.col("cell_rank")), "run")
    grouped = runs.groupBy("scope_id", "run").agg(
        F.sort_array(F.collect_list(F.struct("cell_rank", "cell_x", "cell_y"))).alias("cells"))

    def visit(acc, c):
        skip = is_grid_neighbour(acc["lx"], acc["ly"], c["cell_x"], c["cell_y"])
        seeded = F.struct(c["cell_x"].alias("lx"), c["cell_y"].alias("ly"),
                          F.array_append(acc["seeds"], F.struct(c["cell_x"].alias("x"),
                                                                c["cell_y"].alias("y"))).alias("seeds"))
        return F.when(F.coalesce(skip, F.lit(False)), acc).otherwise(seeded)

    init = F.struct(F.lit(None).cast("bigint").alias("lx"), F.lit(None).cast("bigint").alias("ly"),
                    F.array().cast(_SEED_T).alias("seeds"))
    seeds = grouped.select("scope_id", F.explode(F.aggregate("cells", init, visit)["seeds"]).alias("s"))
    return seeds.select("scope_id", F.col("s.x").alias("seed_x"), F.col("s.y").alias("seed_y"))


def region_cells_last_seed(scoped: DataFrame) -> DataFrame:
    """Seed and member cells under last_seed: scope_id, seed_x, seed_y, cell_x, cell_y."""
    seeds = last_seed_seeds(scoped)
    nb = grid_neighbours(scoped)
    return (seeds.join(nb.withColumnsRenamed({"cell_x": "seed_x", "cell_y": "seed_y"}),
                       ["scope_id", "seed_x", "seed_y"])
            .select("scope_id", "seed_x", "seed_y", F.col("nb_x").alias("cell_x"),
                    F.col("nb_y").alias("cell_y")))


def _priority():
    return F.struct((-F.col("n_stays")).alias("k"), F.col("cell_x").alias("x"), F.col("cell_y").alias("y"))


def settle_tiles(cells: DataFrame, tile: int) -> DataFrame:
    """Decide the undecided cells of every square of `tile` x `tile` cells.

    Each square also gets the cells around its border.  Its cells are visited
    densest first: one next to a seed is used; one whose denser neighbours are
    all used is a seed; one next to a denser undecided cell stays undecided.
    Returns the cells that were undecided, with their new status.
    """
    columns = ["scope_id", "cell_x", "cell_y", "n_stays", "status"]

    def visit(square: pd.DataFrame) -> pd.DataFrame:
        square = square.sort_values(["n_stays", "cell_x", "cell_y"], ascending=[False, True, True])
        own = (square["cell_x"] // tile == square["tile_x"]) & (square["cell_y"] // tile == square["tile_y"])
        seen = {}
        for x, y, status, inside in zip(*(s.tolist() for s in (square["cell_x"], square["cell_y"], square["status"], own))):
            if status == "U":
                around = {seen.get(((x + i) % (GRID_COLS + 1), y + j)) for i in (-1, 0, 1) for j in (-1, 0, 1)}
                if "S" in around:
                    status = "D"
                elif inside and "U" not in around:
                    status = "S"
            seen[x, y] = status
        undecided = own & (square["status"] == "U")
        return square.assign(status=list(seen.values()))[undecided][columns]

    def squares(places: list) -> Column:
        return F.explode(F.array_distinct(F.array(*[F.floor(p / tile) for p in places])))

    dealt = (cells.select(*columns, squares([F.pmod(F.col("cell_x") + d, F.lit(GRID_COLS + 1)) for d in (-1, 0, 1)]).alias("tile_x"))
             .select("*", squares([F.col("cell_y") + d for d in (-1, 0, 1)]).alias("tile_y")))
    return dealt.groupBy("scope_id", "tile_x", "tile_y").applyInPandas(
        visit, "scope_id long, cell_x long, cell_y long, n_stays long, status string")


def exclusive_seeds(scoped: DataFrame, tile: int = 512) -> DataFrame:
    """Seeds of the exclusive rule, computed in rounds: scope_id, cell_x, cell_y, n_stays, status.

    status is 'S' for seeds and 'D' for cells used by a seed.  A round settles
    whole squares of the grid, so a chain of cells that wait for each other takes
    one round for each square it crosses.  Only undecided cells and the newest
    seeds go into the next round.  Each round is checkpointed, so a lost executor
    costs one round.  The loop only ends when no cell is undecided.
    """
    checkpoint_root(scoped.sparkSession)
    cells = scoped.select("scope_id", "cell_x", "cell_y", "n_stays").withColumn("status", F.lit("U"))
    settled = None
    while True:
        now = settle_tiles(cells, tile).checkpoint(eager=True)
        decided = now.filter(F.col("status") != "U")
        settled = decided if settled is None else settled.unionByName(decided)
        if now.filter(F.col("status") == "U").isEmpty():
            return settled
        cells = now.filter(F.col("status") != "D")


def region_cells_exclusive(scoped: DataFrame) -> DataFrame:
    """Seed and member cells under the exclusive rule:
    scope_id, seed_x, seed_y, cell_x, cell_y.  Every cell appears exactly once."""
    state = exclusive_seeds(scoped)
    key = ["scope_id", "cell_x", "cell_y"]
    seeds = state.filter(F.col("status") == "S").select(*key, "n_stays")
    edges = symmetric_neighbours(state.select(*key, "n_stays"))
    seed_b = seeds.select("scope_id", F.col("cell_x").alias("nb_x"), F.col("cell_y").alias("nb_y"),
                          _priority().alias("prio"))
    owners = (edges.join(seed_b, ["scope_id", "nb_x", "nb_y"])
              .groupBy(*key).agg(F.min(F.struct("prio", "nb_x", "nb_y")).alias("o"))
              .select(*key, F.col("o.nb_x").alias("seed_x"), F.col("o.nb_y").alias("seed_y")))
    non_seeds = state.filter(F.col("status") == "D").select(*key).join(owners, key)
    own = seeds.select(*key, F.col("cell_x").alias("seed_x"), F.col("cell_y").alias("seed_y"))
    return own.unionByName(non_seeds).select("scope_id", "seed_x", "seed_y", "cell_x", "cell_y")


def summarize_regions(region_cells: DataFrame, counts: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Kept regions with centroid, size and fill ratio.

    Columns: scope_id, seed_x, seed_y, lat, lon, n_cells, n_stays, neighbour_ratio.
    The centroid is the mean over all member stay points; a stay in cells of
    several regions counts in each.  Where ``counts`` has a scope_id, a cell has
    counts of its own in each scope.
    """
    key = [c for c in ("scope_id", "cell_x", "cell_y") if c in counts.columns]
    return (region_cells.join(counts.select(*key, "n_stays", "sum_lat", "sum_lon"), key)
            .groupBy("scope_id", "seed_x", "seed_y")
            .agg(F.count(F.lit(1)).alias("n_cells"), F.sum("n_stays").alias("n_stays"),
                 F.sum("sum_lat").alias("s_lat"), F.sum("sum_lon").alias("s_lon"))
            .filter(F.col("n_stays") >= params.min_region_stays)
            .select("scope_id", "seed_x", "seed_y",
                    (F.col("s_lat") / F.col("n_stays")).alias("lat"),
                    (F.col("s_lon") / F.col("n_stays")).alias("lon"),
                    "n_cells", "n_stays", (F.col("n_cells") / F.lit(9.0)).alias("neighbour_ratio")))


def kept_region_cells(region_cells: DataFrame, regions: DataFrame) -> DataFrame:
    """Member cells of the regions that were kept."""
    return region_cells.join(regions.select("scope_id", "seed_x", "seed_y"),
                             ["scope_id", "seed_x", "seed_y"], "left_semi")


def region_members(stay_cells: DataFrame, region_cells: DataFrame, regions: DataFrame) -> DataFrame:
    """Stay points of each kept region: scope_id, seed_x, seed_y, user_id, arrival."""
    kept = kept_region_cells(region_cells, regions)
    return kept.join(stay_cells.select("user_id", "arrival", "cell_x", "cell_y"), ["cell_x", "cell_y"]) \
        .select("scope_id", "seed_x", "seed_y", "user_id", "arrival")


def region_turnover(stays: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Exclusive regions of each UTC year of arrival, with the cells they share with the years around.

    Each year is a scope of its own.  ``cells_before`` and ``cells_after`` count the
    region's cells that lie in kept regions of the year before and after, and are
    null when that year has no stays.
    """
    counts = (with_cells(stays.withColumn("scope_id", F.year("arrival").cast("bigint")))
              .groupBy("scope_id", "cell_x", "cell_y")
              .agg(F.count(F.lit(1)).alias("n_stays"), F.sum("lat").alias("sum_lat"), F.sum("lon").alias("sum_lon"))
              .checkpoint(eager=True))
    cells = region_cells_exclusive(counts).checkpoint(eager=True)
    regions = summarize_regions(cells, counts, params)
    kept = kept_region_cells(cells, regions)
    out, shared = regions, kept
    for name, step in (("before", 1), ("after", -1)):
        other = kept.select((F.col("scope_id") + step).alias("scope_id"), "cell_x", "cell_y", F.lit(1).alias(name))
        shared = shared.join(other, ["scope_id", "cell_x", "cell_y"], "left")
        years = counts.select((F.col("scope_id") + step).alias("scope_id"), F.lit(True).alias(f"any_{name}")).distinct()
        out = out.join(years, "scope_id", "left")
    region = ["scope_id", "seed_x", "seed_y"]
    shared = shared.groupBy(*region).agg(F.count("before").alias("before"), F.count("after").alias("after"))
    return out.join(shared, region).select(
        F.col("scope_id").cast("int").alias("year"), "seed_x", "seed_y", "lat", "lon", "n_cells", "n_stays",
        *[F.when(F.col(f"any_{name}"), F.col(name)).alias(f"cells_{name}") for name in ("before", "after")])


def region_overlaps(region_cells: DataFrame, regions: DataFrame, counts: DataFrame) -> DataFrame:
    """Pairs of kept regions of a scope sharing member cells, listed once (a < b)."""
    kept = kept_region_cells(region_cells, regions)
    a = kept.select("scope_id", "cell_x", "cell_y", F.col("seed_x").alias("a_seed_x"),
                    F.col("seed_y").alias("a_seed_y"))
    b = kept.select("scope_id", "cell_x", "cell_y", F.col("seed_x").alias("b_seed_x"),
                    F.col("seed_y").alias("b_seed_y"))
    pairs = (a.join(b, ["scope_id", "cell_x", "cell_y"])
             .filter(F.struct("a_seed_x", "a_seed_y") < F.struct("b_seed_x", "b_seed_y"))
             .join(counts.select("cell_x", "cell_y", "n_stays"), ["cell_x", "cell_y"]))
    return pairs.groupBy("scope_id", "a_seed_x", "a_seed_y", "b_seed_x", "b_seed_y").agg(
        F.count(F.lit(1)).alias("shared_cells"), F.sum("n_stays").alias("shared_stays"))


def region_footprints(regions: DataFrame) -> DataFrame:
    """Square map box around each region centroid."""
    return regions.select("scope_id", "seed_x", "seed_y", *[
        v.alias(k) for k, v in footprint_columns().items()])


def mean_neighbour_ratio(regions: DataFrame) -> DataFrame:
    """One row: the mean fill ratio of the regions, null when there are none."""
    return regions.agg(F.avg("neighbour_ratio").alias("mean_neighbour_ratio"))
