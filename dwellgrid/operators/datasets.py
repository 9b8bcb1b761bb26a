"""Smaller and larger test inputs derived from a raw fix table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.parsing import parse_degrees, parse_user


def subset_users(raw: DataFrame, lo: int = 0, hi: int = 24) -> DataFrame:
    """Raw rows (all columns, text unchanged) whose trimmed user is an integer
    in [lo, hi]; chosen by value, repeated rows kept."""
    return raw.filter(parse_user("user").between(lo, hi))


def enlarge(raw: DataFrame, lo: int = 0, hi: int = 24, dlat: float = 1.0, dlon: float = 1.0) -> DataFrame:
    """A copy (copy_id 0) of users lo..hi moved by (dlat, dlon), then every row
    (copy_id 1).  lat/lon are parsed (null when unreadable); other columns keep
    their text, so seq and time repeat across the two kinds."""
    parsed = raw.withColumns({"lat": parse_degrees("lat"), "lon": parse_degrees("lon")})
    cols = ["seq", "time", "lat", "lon", "alt", "label", "user"]
    original = parsed.select(*cols, F.lit(1).alias("copy_id"))
    copy = (parsed.filter(parse_user("user").between(lo, hi) & F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .withColumns({"lat": F.col("lat") + dlat, "lon": F.col("lon") + dlon})
            .select(*cols, F.lit(0).alias("copy_id")))
    return copy.unionByName(original)
