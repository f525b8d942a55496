"""Comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "ticks",
    "tick_docs",
    "tick_changes",
    "tick_updates",
    "tick_volumes",
    "price_moves",
    "securities",
    "name_words",
]


def duckdb_frame(folder: Path, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = folder / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, (datetime.date, datetime.datetime)):
        return pd.Timestamp(v).value // 1000
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x if not (isinstance(x, float) and math.isnan(x)) else None) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-6) -> None:
    got = spark_frame(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = normalise(got)
    b = normalise(expected)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    mismatches = []
    for x, y in zip(a, b):
        if x == y:
            continue
        if len(x) == len(y) and all(
            (p == q)
            or (isinstance(p, float) and isinstance(q, float) and abs(p - q) <= float_tol * max(1.0, abs(q)))
            for p, q in zip(x, y)
        ):
            continue
        mismatches.append((x, y))
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
