"""Compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from takedown_lens.schema import SHEET_TABLES

TABLES = ("workbooks",) + SHEET_TABLES


def duckdb_rows(source_dir, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    """Equal as multisets of rows, doubles compared with a relative tolerance."""
    got = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _same(g, w), f"row {g!r} != expected {w!r}"
