"""Algorithm parameters.

The defaults are the thresholds of the stay-point / grid-clustering method of
Zheng, Zheng, Xie and Yang (WWW 2010) as the mining job applies them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

# Earth radius used by every haversine distance, metres (equatorial radius).
EARTH_RADIUS_M = 6378137.0

# Grid cell side in degrees: a 1000 m region side split into 3 cells,
# at 111111 m per degree.  Kept as the double expression 1000 / 3 / 111111.
CELL_STEP_DEG = 1000.0 / 3 / 111111

# Grid rows and columns of the shifted world extent (180 x 360 degrees).
GRID_ROWS = math.floor(180 / CELL_STEP_DEG)  # 59999
GRID_COLS = math.floor(360 / CELL_STEP_DEG)  # 119999

# Side of the square drawn around a region centroid on maps, degrees.
FOOTPRINT_SIDE_DEG = 600 / 111111

# Hash-bucket scope of a cell: ((x * 73856093 + y * 19349663) % 1000003) % n.
HASH_X_MULT = 73856093
HASH_Y_MULT = 19349663
HASH_MODULUS = 1000003

# Raw timestamp text format of the export (UTC).
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class Params:
    """Thresholds of the stay-point and stay-region rules."""

    distance_m: float = 200.0  # a fix farther than this from the anchor leaves the stay
    min_dwell_s: int = 1200  # a segment lasting at least this long is a stay
    min_region_stays: int = 3  # regions with fewer stay points are dropped
    n_scopes: int = 4  # latitude bands or hash buckets clustered separately
    chunk_rows: int = 50_000  # fixes scanned together; longer tracks are scanned in parallel chunks
    chunk_s: int = 6 * 3600  # time blocks in which running values along a track are computed

    def __post_init__(self):
        if not 1 <= self.n_scopes <= GRID_ROWS:
            raise ValueError(f"n_scopes must be in [1, {GRID_ROWS}], got {self.n_scopes}")
        if self.chunk_s <= 0 or self.chunk_rows <= 0:
            raise ValueError("chunk_s and chunk_rows must be positive")


DEFAULT = Params()
