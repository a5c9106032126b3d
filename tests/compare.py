"""Order-insensitive comparison of a Spark result with a DuckDB query of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

LANDED_TABLES = ["channel_list", "video_stats", "legacy_files", "legacy_lines", "uploads", "master_docs",
                 "playlists", "playlist_items", "video_comments", "ranking_rows", "stat_responses"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    """Collect a Spark result as Python objects (timestamps as UTC)."""
    cols = sdf.columns
    return pd.DataFrame([tuple(r) for r in sdf.collect()], columns=cols, dtype=object)


def assert_same(sdf, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The Spark frame and the SQL result hold the same rows (as a multiset)."""
    cur = con.execute(sql)
    expected = pd.DataFrame(cur.fetchall(), columns=[d[0] for d in cur.description], dtype=object)
    got = spark_rows(sdf)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = _rows(got, list(got.columns)), _rows(expected, list(got.columns))
    if g != e:
        gs, es = set(g), set(e)
        only_g = [r for r in g if r not in es][:5]
        only_e = [r for r in e if r not in gs][:5]
        raise AssertionError(f"{len(g)} vs {len(e)} rows; only in Spark: {only_g}; only in SQL: {only_e}")
