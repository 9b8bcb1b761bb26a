"""Distance and grid formulas as Spark column expressions."""

import pytest
from pyspark.sql import functions as F

from dwellgrid.functions.geo import haversine_m
from dwellgrid.functions.grid import cell_x, cell_y

DISTANCES = [
    ((0, 0), (0, 1), 111319.491),
    ((40, 116), (40.00179, 116), 199.262),
    ((40, 116), (40.0018, 116), 200.375),
    ((0, 179.9995), (0, -179.9995), 111.319),
    ((0, 0), (0, 180), 20037508.343),
]

# (lon, lat) -> (cell_x, cell_y)
CELLS = [
    ((-180, 90), (0, 0)), ((0, 0), (59999, 29999)), ((116.3184, 39.9847), (98772, 16671)),
    ((179.996, 0), (119998, 29999)), ((179.999, 0), (119999, 29999)), ((180, -90), (119999, 59999)),
    ((0, 89), (59999, 333)), ((0, 91), (59999, 333)),
]


def test_haversine(spark):
    rows = [(float(a[0]), float(a[1]), float(b[0]), float(b[1]), m) for a, b, m in DISTANCES]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double, m double")
    for r in df.select("m", haversine_m("lat1", "lon1", "lat2", "lon2").alias("d")).collect():
        assert r.d == pytest.approx(r.m, abs=1e-3)


def test_haversine_null_stays_null(spark):
    df = spark.createDataFrame([(None, None, 1.0, 1.0)], "a double, b double, c double, d double")
    assert df.select(haversine_m("a", "b", "c", "d").alias("x")).first().x is None


def test_grid_cells(spark):
    df = spark.createDataFrame([(float(p[0]), float(p[1]), c[0], c[1]) for p, c in CELLS],
                               "lon double, lat double, x long, y long")
    for r in df.select("x", "y", cell_x("lon").alias("cx"), cell_y("lat").alias("cy")).collect():
        assert (r.cx, r.cy) == (r.x, r.y)
