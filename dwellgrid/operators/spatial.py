"""Spatial joins written as equi-joins on grid buckets.

Neither side is ever compared with every row of the other: points and boxes
(or points and points) meet only in shared buckets, and an exact predicate
filters the candidates.  Spark then chooses broadcast or shuffle joins from its
own size estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.geo import haversine_m, in_box

_M_PER_DEG = 111_000.0  # a little under the true 111.3 km, so buckets err large


def points_in_boxes(points: DataFrame, boxes: DataFrame, box_id: list[str], bucket_deg: float,
                    lat="lat", lon="lon", bounds=("min_lat", "max_lat", "min_lon", "max_lon")) -> DataFrame:
    """Pairs of a point and every box holding it (inclusive bounds, no wrap).

    Each box is exploded into the `bucket_deg` buckets it covers; each point
    falls in one bucket.  Returns the point's columns plus the box's `box_id`
    columns.
    """
    lo_lat, hi_lat, lo_lon, hi_lon = bounds
    b = F.lit(bucket_deg)
    cells = (boxes.select(*box_id, *bounds)
             .withColumn("by", F.explode(F.sequence(F.floor(F.col(lo_lat) / b), F.floor(F.col(hi_lat) / b))))
             .withColumn("bx", F.explode(F.sequence(F.floor(F.col(lo_lon) / b), F.floor(F.col(hi_lon) / b)))))
    cells = cells.withColumnsRenamed({c: f"_box_{c}" for c in bounds})
    pts = points.withColumns({"by": F.floor(F.col(lat) / b), "bx": F.floor(F.col(lon) / b)})
    joined = pts.join(cells, ["by", "bx"])
    inside = in_box(lat, lon, *[f"_box_{c}" for c in bounds])
    return joined.filter(inside).drop("by", "bx", *[f"_box_{c}" for c in bounds])


def _band(lat_col, d_deg):
    return F.floor(F.col(lat_col) / F.lit(d_deg))


def _band_scale(band, d_deg):
    """Longitude compression of a latitude band, taken at its edge nearest the
    pole so that a bucket is never narrower than `d_deg` of latitude."""
    edge = F.greatest(F.abs(band * d_deg), F.abs((band + 1) * d_deg))
    c = F.cos(F.radians(F.least(edge, F.lit(90.0))))
    return F.when(c < 0.01, F.lit(0.0)).otherwise(c)


def _x(lon_col, scale, d_deg):
    return F.when(scale == 0.0, F.lit(0)).otherwise(F.floor(lon_col * scale / F.lit(d_deg)))


def pairs_within(left: DataFrame, right: DataFrame, radius_m: float, l_key: list[str], r_key: list[str],
                 same: list[tuple[str, str]] = (), lat="lat", lon="lon") -> DataFrame:
    """Pairs of a left and a right point at most `radius_m` apart (haversine).

    Buckets are `radius_m` of latitude high and at least as wide; the right
    side is copied into the 3x3 buckets around its own (with its longitude
    also shifted by 360 degrees near the antimeridian), the left side probes
    its own bucket.  `same` adds equality conditions (left col, right col).
    Returns l_key, r_key columns and dist_m.
    """
    d = radius_m / _M_PER_DEG
    lsel = left.select(*l_key, *[a for a, _ in same], F.col(lat).alias("l_lat"), F.col(lon).alias("l_lon"))
    lsel = lsel.withColumn("band", _band("l_lat", d))
    lsel = lsel.withColumn("bx", _x(F.col("l_lon"), _band_scale(F.col("band"), d), d))
    rsel = right.select(*[F.col(c).alias(f"r_{c}") for c in r_key], *[F.col(b).alias(a) for a, b in same],
                        F.col(lat).alias("r_lat"), F.col(lon).alias("r_lon"))
    rsel = rsel.withColumn("r_band", _band("r_lat", d))
    shifts = [F.lit(0.0), F.when(F.col("r_lon") > 180 - 1, F.lit(-360.0)),
              F.when(F.col("r_lon") < -180 + 1, F.lit(360.0))]
    keys = []
    for db in (-1, 0, 1):
        band = F.col("r_band") + db
        scale = _band_scale(band, d)
        for sh in shifts:
            cx = _x(F.col("r_lon") + sh, scale, d)
            for dx in (-1, 0, 1):
                keys.append(F.when(sh.isNotNull(), F.struct(band.alias("band"), (cx + dx).alias("bx"))))
    rsel = (rsel.withColumn("k", F.explode(F.array_distinct(F.filter(F.array(*keys), lambda k: k.isNotNull()))))
            .select("*", "k.band", "k.bx").drop("k", "r_band"))
    joined = lsel.join(rsel, ["band", "bx", *[a for a, _ in same]])
    dist = haversine_m("l_lat", "l_lon", "r_lat", "r_lon")
    return (joined.withColumn("dist_m", dist).filter(F.col("dist_m") <= radius_m)
            .select(*l_key, *[F.col(f"r_{c}").alias(c if c not in l_key else f"other_{c}") for c in r_key],
                    "dist_m"))
