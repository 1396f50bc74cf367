"""Compare a Spark result with the same query written in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "bl_notes",
    "bl_attachments",
    "bl_page_files",
    "bl_submissions",
    "bl_submission_photos",
    "bl_capture_log",
    "bl_rename_requests",
]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (np.floating, float, decimal.Decimal)):
        return round(float(v), 6)
    return v


def rows(table) -> list[tuple]:
    cols = table.column_names
    out = [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return table.column_names, rows(table)


def assert_same(df, tables_dir: str, sql: str) -> int:
    """Assert that a Spark DataFrame and the SQL return the same rows; returns the row count."""
    cols, got = spark_rows(df)
    exp_table = duck(tables_dir, sql)
    assert cols == exp_table.column_names, (cols, exp_table.column_names)
    exp = rows(exp_table)
    assert len(got) == len(exp), (len(got), len(exp))
    for a, b in zip(got, exp):
        assert a == b, (a, b)
    return len(got)
