"""Multiset comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("landing_records", "record_history", "serving_bikes", "api_pages", "api_details", "crawl_runs")


def canon(x):
    """A hashable, type-neutral form of one value."""
    if x is None or x is pd.NaT:
        return None
    if isinstance(x, dict):
        return tuple(canon(v) for v in x.values())
    if hasattr(x, "asDict"):
        return tuple(canon(v) for v in x)
    if isinstance(x, (list, tuple, np.ndarray)):
        return ("list",) + tuple(canon(v) for v in x)
    if isinstance(x, (float, np.floating)):
        if math.isnan(x):
            return None
        return int(x) if float(x).is_integer() else round(float(x), 9)
    if isinstance(x, np.integer):
        return int(x)
    if isinstance(x, np.bool_):
        return bool(x)
    if isinstance(x, (pd.Timestamp, datetime.datetime)):
        t = pd.Timestamp(x)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return str(t.date()) if t == t.normalize() else str(t)
    if isinstance(x, datetime.date):
        return str(x)
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    return x


def rows_of(frame: pd.DataFrame) -> Counter:
    return Counter(repr(tuple(canon(v) for v in r)) for r in frame.itertuples(index=False, name=None))


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.sql(sql).df()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    got, want = rows_of(actual), rows_of(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:2]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:2]}")
