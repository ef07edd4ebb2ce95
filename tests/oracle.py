"""Compares a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "bid_clearings",
    "tariff_transactions", "market_share_reports", "balancing_transactions", "game_file_lines",
    "tariff_action_log", "tariff_reward_log", "wholesale_log", "broker_messages",
]


_CACHE: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    # Tables are loaded into memory: DuckDB's Parquet filter pushdown mishandles NaN.
    if root in _CACHE:
        return _CACHE[root]
    con = _CACHE[root] = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _clean(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_clean(x) for x in v)
    return v


def _sort_key(row):
    # Exact columns first, then floats coarsely, so tiny float noise cannot reorder rows.
    exact = tuple(repr(v) for v in row if not isinstance(v, (float, tuple)))
    approx = tuple(repr(round(v, 3)) if isinstance(v, float) else repr(v) for v in row if isinstance(v, (float, tuple)))
    return exact + approx


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return sorted((tuple(_clean(v) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_clean(v) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def assert_same(df, con, sql, rel=1e-7):
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    diff = [(a, b) for a, b in zip(got, want) if not _close(a, b, rel)]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:2]}"
