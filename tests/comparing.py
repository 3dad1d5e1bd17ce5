"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from datetime import date, datetime
from pathlib import Path

import duckdb
import pandas as pd

INPUT_TABLES = ("accident_reports", "delivery_files", "landed_days", "api_requests")


class DuckResult:
    """Rows of a DuckDB statement as native Python values, with column names."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duck_result(tables_dir: str, sql: str) -> DuckResult:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return DuckResult(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (pd.Timestamp, datetime)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(records):
    return [tuple(_norm(v) for v in r) for r in records]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def assert_same_rows(spark_df, duck_df: DuckResult, rel_tol: float = 1e-9) -> None:
    """Same columns (by name, in order) and the same multiset of rows."""
    assert list(spark_df.columns) == list(duck_df.columns), (spark_df.columns, list(duck_df.columns))
    got = sorted(_rows(spark_df.collect()), key=_sort_key)
    want = sorted(_rows(duck_df.rows), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (g, w)
            elif isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
                assert math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
