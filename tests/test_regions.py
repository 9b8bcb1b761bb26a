"""Golden cases of both clustering rules on hand-made cell tables."""

import random

import pytest

from dwellgrid.operators import regions
from dwellgrid.operators.cells import with_scope
from dwellgrid.operators.regions import region_cells_exclusive, region_cells_last_seed
from dwellgrid.params import GRID_COLS

# cells (x, y, stay points) -> regions as {(seed x, seed y): stay points}
CASES = {
    "reseed": ([(100, 100, 5), (200, 200, 4), (101, 100, 3)],
               {(100, 100): 8, (200, 200): 4, (101, 100): 8}, {(100, 100): 8, (200, 200): 4}),
    "chain": ([(100, 100, 5), (101, 100, 4), (102, 100, 3)],
              {(100, 100): 9, (102, 100): 7}, {(100, 100): 9, (102, 100): 3}),
    "too_thin": ([(100, 100, 2)], {}, {}),
    "diagonal": ([(100, 100, 2), (101, 101, 1)], {(100, 100): 3}, {(100, 100): 3}),
    "dropped_seed": ([(100, 100, 3), (200, 200, 2), (101, 100, 1)],
                     {(100, 100): 4, (101, 100): 4}, {(100, 100): 4}),
    "tie": ([(100, 100, 2), (101, 100, 2), (102, 100, 2)], {(100, 100): 4, (102, 100): 4}, {(100, 100): 4}),
    "band_edge": ([(100, 14998, 2), (100, 14999, 2)], {(100, 14998): 4}, {(100, 14998): 4}),
    "wrap_east": ([(119998, 100, 3), (0, 100, 2)], {(119998, 100): 5}, {(119998, 100): 3}),
    "no_wrap_west": ([(0, 100, 3), (119998, 100, 2)], {(0, 100): 3, (119998, 100): 5}, {(0, 100): 3}),
    "last_column": ([(119999, 100, 5)], {}, {(119999, 100): 5}),
}


def _regions(spark, cells, rule, scopes="one"):
    df = spark.createDataFrame(cells, "cell_x long, cell_y long, n_stays long")
    scoped = with_scope(df, scopes, 4)
    rc = region_cells_last_seed(scoped) if rule == "last_seed" else region_cells_exclusive(scoped)
    sizes = {(r.cell_x, r.cell_y): r.n_stays for r in df.collect()}
    out = {}
    for r in rc.collect():
        out[(r.seed_x, r.seed_y)] = out.get((r.seed_x, r.seed_y), 0) + sizes[(r.cell_x, r.cell_y)]
    return {k: v for k, v in out.items() if v >= 3}


@pytest.mark.parametrize("name", sorted(CASES))
def test_last_seed(spark, name):
    cells, expected, _ = CASES[name]
    assert _regions(spark, cells, "last_seed") == expected


@pytest.mark.parametrize("name", sorted(CASES))
def test_exclusive(spark, name):
    cells, _, expected = CASES[name]
    assert _regions(spark, cells, "exclusive") == expected


def test_exclusive_seeds_equal_a_sequential_visit(spark):
    rng = random.Random(4)
    width = GRID_COLS + 1  # the grid's last column neighbours its first
    cells = {((x - 20) % width, y): rng.randint(1, 3) for x in range(40) for y in range(30) if rng.random() < 0.6}
    used, expected = set(), set()
    for x, y in sorted(cells, key=lambda c: (-cells[c], c)):
        if (x, y) not in used:
            expected.add((x, y))
            used |= {((x + i) % width, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)}
    df = spark.createDataFrame([(0, *c, n) for c, n in cells.items()], "scope_id long, cell_x long, cell_y long, n_stays long")
    found = regions.exclusive_seeds(df, tile=7).collect()
    assert sorted((r.cell_x, r.cell_y) for r in found) == sorted(cells)
    assert {(r.cell_x, r.cell_y) for r in found if r.status == "S"} == expected


def test_a_long_row_of_equal_cells_settles_in_few_rounds(spark, monkeypatch):
    rounds, settle = [], regions.settle_tiles
    monkeypatch.setattr(regions, "settle_tiles", lambda *args: rounds.append(1) or settle(*args))
    row = spark.range(100, 10100).selectExpr("0L as scope_id", "id as cell_x", "50L as cell_y", "2L as n_stays")
    seeds = regions.exclusive_seeds(row).where("status = 'S'").collect()
    assert sorted(r.cell_x for r in seeds) == list(range(100, 10100, 2))
    assert len(rounds) <= 30


def test_band_edge_splits_with_four_bands(spark):
    assert _regions(spark, CASES["band_edge"][0], "last_seed", "bands") == {}
