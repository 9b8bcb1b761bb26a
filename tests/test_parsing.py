"""Typed fields of raw fixes."""

from dwellgrid.operators.fixes import rejected_fixes, valid_fixes
from dwellgrid.sources.tables import RAW_FIXES_SCHEMA


def test_each_field_is_parsed_once(spark):
    plan = valid_fixes(spark.createDataFrame([], RAW_FIXES_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("gettimestamp(") == 1


def test_fields_are_judged_once_and_in_compiled_code(spark):
    # Functions on arrays with a lambda are interpreted row by row.
    raw = spark.createDataFrame([], RAW_FIXES_SCHEMA)
    plans = [f(raw)._jdf.queryExecution().optimizedPlan().toString() for f in (valid_fixes, rejected_fixes)]
    assert all(p.count("gettimestamp(") == 1 and "lambda" not in p for p in plans)


def test_plain_and_odd_forms(spark):
    # Made-up rows: plain fields, fields with white space around them, and malformed ones.
    good = [("2022-01-02 03:04:05", "1.5", "-2", "7"), ("2022-01-02 03:04:05", " +1.5 ", " -2.", "\t7\n")]
    bad = [("2022-01-02 24:00:00", "1", "1", "7"), ("2022-02-30 00:00:00", "1", "1", "7"), ("2022-01-02 03:04:05\n", "1", "1", "7"),
           ("2022-01-02 03:04:05", "1e3", "1", "7"), ("2022-01-02 03:04:05", "NaN", "1", "7"), ("2022-01-02 03:04:05", "1", "1,5", "7"),
           ("2022-01-02 03:04:05", "1", "1", "99999999999999999999"), ("2022-01-02 03:04:05", "1", None, "7"), (None, "1", "1", "7")]
    rows = [(k, time, lat, lon, None, None, user) for k, (time, lat, lon, user) in enumerate(good + bad)]
    found = valid_fixes(spark.createDataFrame(rows, RAW_FIXES_SCHEMA)).selectExpr("seq", "string(ts)", "lat", "lon", "user_id")
    assert sorted(map(tuple, found.collect())) == [(k, "2022-01-02 03:04:05", 1.5, -2.0, 7) for k in range(2)]
