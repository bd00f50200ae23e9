"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ["search_log", "booking_log", "city_master", "hotel_map", "hotel_rooms", "booking_times",
              "travelers", "upload_lines"]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if hasattr(v, "date") and hasattr(v, "hour"):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    # doubles that differ by rounding must not change the order, so they come last and rounded
    return sorted(out, key=lambda r: (tuple((x is None, str(x)) for x in r if not isinstance(x, float)),
                                      tuple(round(x, 3) for x in r if isinstance(x, float))))


def same_cell(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, label: str = ""):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(expected.columns) == cols, f"{label}: columns {list(expected.columns)} != {cols}"
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} expected"
    for x, y in zip(a, b):
        assert all(map(same_cell, x, y)), f"{label}: first difference\n spark: {x}\n   sql: {y}"
