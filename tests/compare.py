"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("gps_fixes", "participants", "pois", "activity_notes", "towns")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]

    def key(r):
        return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in r)
    return sorted(out, key=key)


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-7) -> str | None:
    """None when equal as multisets (floats within tolerance), else a message."""
    cols = list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    if missing:
        return f"missing columns {missing}"
    if len(actual) != len(expected):
        return f"row count {len(actual)} != {len(expected)}"
    a, e = _rows(actual, cols), _rows(expected, cols)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{c}: {ra} != {re_}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                    return f"{c}: {ra} != {re_}"
            elif x != y:
                return f"{c}: {ra} != {re_}"
    return None
