"""Helpers to compare a Spark result with a DuckDB result as unordered bags of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["flow_records", "captures", "noise_profiles", "capture_lines"]


def duckdb_with_tables(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.10e}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_) or (a == b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare_rows(spark_rows, duck_rows, columns, rel=1e-9):
    """Return a list of differences (empty when the bags match)."""
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(s) != len(d):
        problems.append(f"row counts differ: spark {len(s)} vs duckdb {len(d)}")
        return problems
    for i, (a, b) in enumerate(zip(s, d)):
        for c, x, y in zip(columns, a, b):
            if not _close(x, y, rel):
                problems.append(f"row {i} column {c}: spark {x!r} vs duckdb {y!r}")
                break
        if len(problems) > 5:
            break
    return problems


def run_and_compare(spark, query, sql: str, folder: str, rel: float = 1e-9):
    df = query(spark, folder)
    cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    con = duckdb_with_tables(folder)
    rel_ = con.sql(sql)
    dcols = rel_.columns
    duck_rows = rel_.fetchall()
    problems = []
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {cols} vs duckdb {dcols}")
        return problems
    return problems + compare_rows(spark_rows, duck_rows, cols, rel)
