"""World grid of square cells in degrees, and the scopes clustered separately.

The origin is the north-west corner: x grows east from longitude -180 and y
grows south from latitude 90.  Because y uses |lat - 90|, latitude 91 shares a
row with 89.  There is no wrap or clamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellgrid.params import (
    CELL_STEP_DEG, GRID_COLS, GRID_ROWS, HASH_MODULUS, HASH_X_MULT, HASH_Y_MULT,
)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def cell_x(lon="lon") -> Column:
    return F.floor((_c(lon) + 180.0) / F.lit(CELL_STEP_DEG)).cast("bigint")


def cell_y(lat="lat") -> Column:
    return F.floor(F.abs(_c(lat) - 90.0) / F.lit(CELL_STEP_DEG)).cast("bigint")


def band_scope(cell_y_col="cell_y", n_bands: int = 4) -> Column:
    """Latitude band of a cell: equal bands of floor(rows / n) grid rows, the last
    band taking the remainder."""
    height = GRID_ROWS // n_bands
    return F.least(F.floor(_c(cell_y_col) / F.lit(height)), F.lit(n_bands - 1)).cast("bigint")


def hash_scope(cell_x_col="cell_x", cell_y_col="cell_y", n_buckets: int = 4) -> Column:
    """Hash bucket of a cell, in 64-bit integers with the dividend's sign kept."""
    h = (_c(cell_x_col) * F.lit(HASH_X_MULT) + _c(cell_y_col) * F.lit(HASH_Y_MULT)) % F.lit(HASH_MODULUS)
    return (h % F.lit(n_buckets)).cast("bigint")


def wrap_offsets(col: Column, modulus: int) -> list[Column]:
    """(v - 1) % m, v % m, (v + 1) % m with the dividend's sign kept (Java %)."""
    return [(col + d) % F.lit(modulus) for d in (-1, 0, 1)]


def is_grid_neighbour(a_x, a_y, b_x, b_y) -> Column:
    """True when cell b lies in the 3x3 block of cell a under the grid's wrap rule:
    b.x is one of (a.x + i) % cols and b.y one of (a.y + j) % rows, i, j in -1..1.

    The relation is not symmetric at the edges: column 0 does not wrap west,
    column cols-1 wraps east to 0, and index cols (or rows) is nobody's neighbour.
    """
    a_x, a_y, b_x, b_y = map(_c, (a_x, a_y, b_x, b_y))
    x_ok = F.lit(False)
    for v in wrap_offsets(a_x, GRID_COLS):
        x_ok = x_ok | (v == b_x)
    y_ok = F.lit(False)
    for v in wrap_offsets(a_y, GRID_ROWS):
        y_ok = y_ok | (v == b_y)
    return x_ok & y_ok
