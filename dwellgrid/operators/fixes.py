"""Typed fixes from raw text rows, with malformed rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.parsing import parse_degrees, parse_time, parse_user
from dwellgrid.operators.ranking import rank_in_order

FIX_COLUMNS = ["seq", "user_id", "ts", "lat", "lon", "label"]
RAW_COLUMNS = ["seq", "time", "lat", "lon", "alt", "label", "user"]


def with_parsed_fields(raw: DataFrame) -> DataFrame:
    """Add parsed user_id, ts, lat_v, lon_v (null where a field is invalid).

    They come out of `inline`, as a filter on plain columns would parse each field twice:
    to judge it and to return it.
    """
    fields = F.struct(parse_user("user").alias("user_id"), parse_time("time").alias("ts"),
                      parse_degrees("lat").alias("lat_v"), parse_degrees("lon").alias("lon_v"))
    return raw.select("*", F.inline(F.array(fields)))


def _failed_fields(df: DataFrame):
    return F.concat_ws(
        ",",
        F.when(F.col("ts").isNull(), F.lit("time")),
        F.when(F.col("lat_v").isNull(), F.lit("lat")),
        F.when(F.col("lon_v").isNull(), F.lit("lon")),
        F.when(F.col("user_id").isNull(), F.lit("user")),
    )


def _is_valid():
    return (F.col("user_id").isNotNull() & F.col("ts").isNotNull()
            & F.col("lat_v").isNotNull() & F.col("lon_v").isNotNull())


def valid_fixes(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid rows as typed fixes, repeated rows NOT yet removed.

    Columns: seq, user_id, ts, lat, lon, label, plus any `extra` raw columns.
    Removing copies needs a shuffle on the key; callers that shuffle by user
    anyway remove them there instead of paying for a separate exchange.
    """
    parsed = with_parsed_fields(raw).filter(_is_valid())
    return parsed.select("seq", "user_id", "ts", F.col("lat_v").alias("lat"), F.col("lon_v").alias("lon"), "label", *extra)


def parse_fixes(raw: DataFrame) -> DataFrame:
    """One typed row per distinct seq of the valid raw rows."""
    return valid_fixes(raw).dropDuplicates(["seq"])


def number_fixes(raw: DataFrame) -> DataFrame:
    """Raw rows without line numbers, with ``seq`` by user, time and place.

    Valid rows that are equal in these count as copies and are kept once;
    invalid rows have no number.  The order of files and rows does not matter.
    """
    parsed = with_parsed_fields(raw)
    keys = ["user_id", "ts", "lat_v", "lon_v"]
    once = parsed.filter(_is_valid()).dropDuplicates(keys).withColumn("_all", F.lit(0)).drop("seq")
    numbered = rank_in_order(once, "_all", [F.asc(c) for c in keys], "seq")
    return numbered.select(raw.columns).unionByName(
        parsed.filter(~_is_valid()).withColumn("seq", F.lit(None).cast("bigint")).select(raw.columns))


def rejected_fixes(raw: DataFrame) -> DataFrame:
    """Invalid raw rows as given, with `failed`: the comma-separated bad fields."""
    p = with_parsed_fields(raw)
    return (p.filter(~_is_valid())
             .withColumn("failed", _failed_fields(p))
             .select(*raw.columns, "failed"))


def judged_fixes(raw: DataFrame) -> DataFrame:
    """Every raw row as a typed fix, with `failed` (as in `rejected_fixes`) and, for invalid rows, the row as given.

    `failed` and `given` are null for valid rows.
    """
    p = with_parsed_fields(raw)
    return p.select("seq", "user_id", "ts", F.col("lat_v").alias("lat"), F.col("lon_v").alias("lon"), "label",
                    F.when(~_is_valid(), _failed_fields(p)).alias("failed"),
                    F.when(~_is_valid(), F.struct(*[F.col(c) for c in RAW_COLUMNS])).alias("given"))


def field_problems(raw: DataFrame) -> DataFrame:
    """Raw rows with one boolean column per invalid field and `valid`."""
    p = with_parsed_fields(raw)
    return p.select(
        "seq",
        F.col("ts").isNull().alias("bad_time"),
        F.col("lat_v").isNull().alias("bad_lat"),
        F.col("lon_v").isNull().alias("bad_lon"),
        F.col("user_id").isNull().alias("bad_user"),
        _is_valid().alias("valid"),
        F.col("lat_v").alias("lat"),
        F.col("lon_v").alias("lon"),
    )
