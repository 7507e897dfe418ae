"""Run a statement in DuckDB over a table folder and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import os

import duckdb

PROJECT_TABLES = ["userflow", "cohort", "manifest_lines", "pings", "guess_pings",
                  "cell_catalog", "category_weights", "cell_positions", "profiles",
                  "feed_files"]


def _files(path: str) -> str:
    """A glob for a Parquet table that is either one file or a folder of part files."""
    return f"{path}/*.parquet" if os.path.isdir(path) else path


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for name in PROJECT_TABLES:
            path = f"{base_dir}/{name}.parquet"
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{_files(path)}')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if v != v else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.4g}"))
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return ("n", "") if v is None else ("v", v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _tolerant_equal(a: Counter, b: Counter) -> bool:
    left = sorted(a.elements(), key=_coarse)
    right = sorted(b.elements(), key=_coarse)
    return len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right))


def assert_same(spark_df, sql: str, base_dir: str) -> int:
    """Spark's rows and DuckDB's rows agree as multisets, column by column."""
    names, expected = duck_rows(sql, base_dir)
    got = spark_df.collect()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    a, b = normalized(got), normalized(expected)
    if a != b and not _tolerant_equal(a, b):
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; "
                             f"only in Spark: {only_spark}; only in DuckDB: {only_duck}")
    return len(got)
