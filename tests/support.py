"""Helpers for comparing Spark query results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["trending_rows", "chart_pages", "category_docs", "landing_events"]


def data_dir(sf: str) -> str:
    """Folder of one scale factor (or the 'odd' copy) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def as_multiset(cols: list[str], rows, order: list[str]) -> Counter:
    idx = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def compare(df, base_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> tuple[bool, str]:
    """Compare a Spark DataFrame with reference SQL as multisets over Spark's columns."""
    spark_cols = [c for c in df.columns if c not in ignore]
    spark_rows = [tuple(r[c] for c in spark_cols) for r in df.collect()]
    ref_cols, ref_rows = duckdb_rows(base_dir, sql)
    missing = [c for c in spark_cols if c not in ref_cols]
    if missing:
        return False, f"reference lacks columns {missing}"
    got = as_multiset(spark_cols, spark_rows, spark_cols)
    want = as_multiset(ref_cols, ref_rows, spark_cols)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra = list((got - want).items())[:3]
    lost = list((want - got).items())[:3]
    return False, (f"spark {sum(got.values())} rows, reference {sum(want.values())} rows; "
                   f"only in spark: {extra}; only in reference: {lost}")
