"""Helpers to compare Spark results with reference results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("stock_extract", "stock_redelivery", "staged_inventory", "warehouse_sites")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    """(exact part, float part) of a normalized row: floats are compared with a tolerance."""
    exact = tuple("<float>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def normalized(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def _close(a, b) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def _unmatched(left: Counter, right: Counter):
    """Rows of ``left`` with no partner in ``right``: exact fields equal, floats within tolerance."""
    pool = {}
    for row in right.elements():
        exact, floats = _split(row)
        pool.setdefault(exact, []).append(floats)
    missing = []
    for row in left.elements():
        exact, floats = _split(row)
        candidates = pool.get(exact, [])
        for i, other in enumerate(candidates):
            if _close(floats, other):
                candidates.pop(i)
                break
        else:
            missing.append(row)
    return missing


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()], names


def diff(spark_df, data_dir: str, sql: str, limit: int = 5):
    """(spark-only, reference-only) rows, or two empty lists when the multisets agree."""
    columns = spark_df.columns
    left = normalized([r.asDict() for r in spark_df.collect()], columns)
    ref, names = duckdb_rows(data_dir, sql)
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    right = normalized(ref, columns)
    only_left = _unmatched(left - right, right - left)[:limit]
    only_right = _unmatched(right - left, left - right)[:limit]
    return only_left, only_right
