"""Compare a Spark DataFrame with the rows of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "contact_versions", "contact_pages", "contact_properties", "owners", "settlement_cases",
    "vehicle_aliases", "estimator_weights", "load_marks",
)


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _is_missing(x) -> bool:
    if isinstance(x, (list, tuple, np.ndarray)):
        return False
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(None if _is_missing(x) else x) for x in rec) for rec in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True).values() for r in rows], columns=df.columns, dtype=object) \
        if rows else pd.DataFrame(columns=df.columns, dtype=object)


def assert_same_rows(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    """Spark result and SQL result hold the same rows (as multisets unless ``ordered``)."""
    expected = duckdb_rows(sql, data_dir)
    actual = spark_rows(df)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _rows(actual), _rows(expected)
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs sql {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i} differs:\nspark {x}\nsql   {y}"


def data_folder(root: str, name: str) -> str:
    """A test-data folder under ``root``; the test is skipped when that folder is absent."""
    import pytest

    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} folder under {root}")
    return path
