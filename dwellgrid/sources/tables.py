"""Declared schemas and readers of the input tables.

Raw fixes are read with a declared all-text schema (plus the integer line
number ``seq``), never inferred, so malformed values survive the read and are
judged by the parsing rules instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_FIXES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("time", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("alt", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("user", T.StringType()),
])

PARTICIPANTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("town_id", T.LongType()),
    T.StructField("enrolled_at", T.TimestampType(), False),
    T.StructField("device", T.StringType()),
    T.StructField("sampling_s", T.IntegerType(), False),
    T.StructField("labels_modes", T.BooleanType(), False),
])

POIS_SCHEMA = T.StructType([
    T.StructField("poi_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("category", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("town_id", T.LongType()),
    T.StructField("added_at", T.TimestampType(), False),
])

NOTES_SCHEMA = T.StructType([
    T.StructField("note_id", T.LongType(), False),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("noted_at", T.TimestampType(), False),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("activity", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("body", T.StringType(), False),
])

TOWNS_SCHEMA = T.StructType([
    T.StructField("town_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("country", T.StringType(), False),
    T.StructField("centre_lat", T.DoubleType(), False),
    T.StructField("centre_lon", T.DoubleType(), False),
    T.StructField("min_lat", T.DoubleType(), False),
    T.StructField("max_lat", T.DoubleType(), False),
    T.StructField("min_lon", T.DoubleType(), False),
    T.StructField("max_lon", T.DoubleType(), False),
    T.StructField("utc_offset_min", T.IntegerType(), False),
])

SCHEMAS = {
    "gps_fixes": RAW_FIXES_SCHEMA,
    "participants": PARTICIPANTS_SCHEMA,
    "pois": POIS_SCHEMA,
    "activity_notes": NOTES_SCHEMA,
    "towns": TOWNS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw fix export of a data folder, all fields as text."""
    return read_table(spark, data_dir, "gps_fixes")


def read_trajectories_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of header CSV exports of raw fixes with every field as text.

    Columns are matched by name; ``alt`` and ``label`` may be missing.  ``seq``
    is null where the export has none; `number_fixes` gives such rows numbers.
    """
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in RAW_FIXES_SCHEMA])
