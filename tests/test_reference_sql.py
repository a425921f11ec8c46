"""Every job that has reference SQL returns the same rows as DuckDB running that SQL.

The comparison is order-insensitive (a multiset of rows), with doubles equal to
within 1e-9 relative or absolute, NaN equal to NaN, and timestamps compared as
UTC instants. It runs on the sf0.01 tables and on the small set with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
from collections import defaultdict

import duckdb
import pytest

from marketlens.jobs.sql import reference_queries, reference_sql
from marketlens.sources.tables import RAW_TABLES, table_path

# Jobs that fit a model are checked by law and accuracy tests instead.
TABLE_SETS = ("sf0.01", "odd")


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
    return con


def _value(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def _bucket(row) -> tuple:
    """A coarse key: doubles rounded to 6 places, so float noise keeps rows in one bucket."""
    key = []
    for v in row:
        if isinstance(v, float):
            key.append("nan" if math.isnan(v) else f"{round(v, 6) + 0.0:.6f}")
        else:
            key.append(v)
    return tuple(key)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_differ(got: list[tuple], expected: list[tuple]) -> str | None:
    """None when both row lists hold the same multiset of rows, else a short description."""
    if len(got) != len(expected):
        return f"{len(got)} rows, expected {len(expected)}"
    buckets: dict[tuple, list[tuple]] = defaultdict(list)
    for r in got:
        row = tuple(_value(v) for v in r)
        buckets[_bucket(row)].append(row)
    for r in expected:
        row = tuple(_value(v) for v in r)
        candidates = buckets.get(_bucket(row), [])
        for i, g in enumerate(candidates):
            if len(g) == len(row) and all(_same(x, y) for x, y in zip(g, row)):
                candidates.pop(i)
                break
        else:
            return f"expected row {row} not found"
    return None
CASES = [(name, table_set) for name in sorted(reference_queries()) for table_set in TABLE_SETS]


@pytest.mark.parametrize(("name", "table_set"), CASES)
def test_job_matches_reference_sql(spark, data_root, table_set, name):
    base_dir = str(data_root / table_set)
    job = getattr(importlib.import_module(f"marketlens.jobs.{reference_queries()[name]}"), name)
    df = job(spark, base_dir)
    con = duck_connection(base_dir)
    cursor = con.execute(reference_sql(name))
    expected_cols = [d[0] for d in cursor.description]
    expected = cursor.fetchall()
    assert df.columns == expected_cols
    problem = rows_differ([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem


def test_rows_differ_tolerates_float_noise_only():
    assert rows_differ([(1, 0.1 + 0.2)], [(1, 0.3)]) is None
    assert rows_differ([(1, float("nan"))], [(1, float("nan"))]) is None
    assert rows_differ([(1, 0.3)], [(1, 0.31)]) is not None
    assert rows_differ([(1, None)], [(1, 0.0)]) is not None
    assert rows_differ([(1,), (1,)], [(1,)]) is not None
