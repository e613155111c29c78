"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("quotes", "quote_file_lines", "watchlists", "report_docs", "lineitem")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b)
    return a == b


def rows_equal(left, right, ordered: bool = False) -> tuple[bool, str]:
    lt = [tuple(_norm(v) for v in r) for r in left]
    rt = [tuple(_norm(v) for v in r) for r in right]
    if len(lt) != len(rt):
        return False, f"row count {len(lt)} != {len(rt)}"
    if not ordered:
        key = lambda r: tuple((x is None, str(x)) for x in r)
        lt, rt = sorted(lt, key=key), sorted(rt, key=key)
    for i, (a, b) in enumerate(zip(lt, rt)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row {i}: {a} != {b}"
    return True, ""


def assert_matches(df, con, sql: str, ordered: bool = False):
    got = [tuple(r) for r in df.collect()]
    want = con.execute(sql).fetchall()
    ok, msg = rows_equal(got, want, ordered)
    assert ok, msg
