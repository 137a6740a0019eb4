"""Row-set comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "broker_profiles", "carrier_profiles", "invoice_transactions", "invoice_transactions_json",
    "load_postings", "texas_weather", "city_geocodes", "route_polylines", "route_responses",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    """Engine-neutral form of one value (NULLs, dates, times, numbers, arrays)."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (decimal.Decimal, np.integer, np.floating, int, float)):
        return float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in df[cols].itertuples(index=False)]
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql: str, skip=("computed_at", "last_refreshed"), rel=1e-9):
    a = spark_df.toPandas()
    b = con.execute(sql).df()
    assert list(a.columns) == list(b.columns)
    cols = [c for c in a.columns if c not in skip]
    ra, rb = rows(a, cols), rows(b, cols)
    assert len(ra) == len(rb), f"row counts {len(ra)} != {len(rb)}"
    for x, y in zip(ra, rb):
        for c, u, v in zip(cols, x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= rel * max(1.0, abs(u), abs(v)), (c, u, v)
            else:
                assert u == v, (c, u, v)
