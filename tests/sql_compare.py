"""Test helper: compare a job's DataFrame with the result of its reference SQL on DuckDB.

Rows are compared as multisets (order never matters); doubles are equal when they agree to
a relative 1e-9, dates and timestamps by value.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame

from courtside.plans.oracles import TABLES


def duckdb_result(sql: str, folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder.rstrip('/')}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:10] if type(v).__name__ == "date" else v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "__float__") and not isinstance(v, int):
        return _norm(float(v), digits)
    return v


def rows_of(df: DataFrame):
    return [tuple(r) for r in df.collect()]


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol
    return a == b


def compare(df: DataFrame, sql: str, folder: str, digits: int = 9, tolerance: float | None = None) -> tuple[bool, str]:
    """(equal, message) for the job result ``df`` against ``sql`` over ``folder``.

    With ``tolerance``, rows are paired after sorting on their non-float values and
    floats may differ by that much (for results where rounding an exact half either way
    is right).
    """
    cols, expected = duckdb_result(sql, folder)
    got = rows_of(df)
    if list(df.columns) != list(cols):
        return False, f"columns differ: {df.columns} vs {cols}"
    if tolerance is not None:
        def key(r):
            return tuple("" if isinstance(v, float) or v is None else str(v) for v in r)
        a_rows = sorted((tuple(_norm(v) for v in r) for r in got), key=key)
        b_rows = sorted((tuple(_norm(v) for v in r) for r in expected), key=key)
        if len(a_rows) != len(b_rows):
            return False, f"{len(a_rows)} vs {len(b_rows)} rows"
        for x, y in zip(a_rows, b_rows):
            if not all(_close(u, v, tolerance) for u, v in zip(x, y)):
                return False, f"rows differ: {x} vs {y}"
        return True, f"{len(a_rows)} rows equal within {tolerance}"
    a = Counter(tuple(_norm(v, digits) for v in r) for r in got)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    if a == b:
        return True, f"{len(got)} rows equal"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, f"{len(got)} vs {len(expected)} rows; spark-only {only_a}; sql-only {only_b}"
