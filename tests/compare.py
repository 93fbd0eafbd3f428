"""Comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["works", "work_tags", "work_texts", "listing_pages", "work_pages", "scenario_levels"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_rows, duck_rows, rel=1e-7):
    a, b = normalize(spark_rows), normalize(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
