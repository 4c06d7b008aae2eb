"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["card_txns", "txn_messages", "score_requests", "predictions", "model_runs"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float | int) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, round_to: int = 9) -> None:
    """Same columns, same row count and the same rows in any order."""
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cols, want = duckdb_rows(tables_dir, sql)
    want = [tuple(_norm(v) for v in r) for r in want]
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols]
    assert len(got) == len(want), (len(got), len(want))

    def rounded(row):
        return tuple(round(x, round_to) if isinstance(x, float) else x for x in row)

    got_sorted = sorted(got, key=lambda r: _key(rounded(r)))
    want_sorted = sorted(want, key=lambda r: _key(rounded(r)))
    for g, w in zip(got_sorted, want_sorted):
        assert _close(g, w), (g, w)
