"""Compare a Spark result with a reference statement run on DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_equal(a, b, rel=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if math.isnan(x) and math.isnan(y):
                continue
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif isinstance(x, (tuple, list)) and isinstance(y, (tuple, list)):
            if not rows_equal(list(x), list(y), rel):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, sql: str, tables_dir: str, max_report: int = 5):
    """Return a list of differences (empty when the results agree as multisets)."""
    left = [tuple(r) for r in spark_df.collect()]
    con = duck(tables_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    right = [tuple(r) for r in res.fetchall()]
    problems = []
    if cols != list(spark_df.columns):
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
    if len(left) != len(right):
        problems.append(f"row count differs: spark={len(left)} sql={len(right)}")
    ls = sorted(left, key=lambda r: _key(tuple(_norm(x) for x in r)))
    rs = sorted(right, key=lambda r: _key(tuple(_norm(x) for x in r)))
    for a, b in zip(ls, rs):
        if not rows_equal(list(a), list(b)):
            problems.append(f"spark={a}\n   sql={b}")
            if len(problems) > max_report:
                break
    return problems
