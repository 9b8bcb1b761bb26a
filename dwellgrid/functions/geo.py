"""Great-circle distance and bounding-box predicates as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellgrid.params import EARTH_RADIUS_M, FOOTPRINT_SIDE_DEG


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Haversine metres between two positions given in degrees.

    h = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2), capped at 1 so that
    rounding near antipodes cannot produce NaN; d = 2 R atan2(sqrt h, sqrt(1-h)).
    """
    p1, l1, p2, l2 = (F.radians(_c(v)) for v in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)  # keeps null inputs null
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(h), F.sqrt(1 - h))


def in_box(lat, lon, min_lat, max_lat, min_lon, max_lon) -> Column:
    """Inclusive box test with no wrap across longitude 180."""
    lat, lon = _c(lat), _c(lon)
    return lat.between(_c(min_lat), _c(max_lat)) & lon.between(_c(min_lon), _c(max_lon))


def footprint_columns(lat="lat", lon="lon", side_deg: float = FOOTPRINT_SIDE_DEG) -> dict:
    """Square of side `side_deg` centred on (lat, lon); no wrap or clamp."""
    half = side_deg / 2
    lat, lon = _c(lat), _c(lon)
    return {
        "min_lon": lon - half,
        "min_lat": lat - half,
        "max_lon": lon + half,
        "max_lat": lat + half,
    }
