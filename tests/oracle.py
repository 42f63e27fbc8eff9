"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["card_txn", "txn_messages", "report_lake", "fraud_lake", "events"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0",)
    return ("v", v)


def _coarse(v):
    # Sort key: floats rounded to four significant digits, so rows line up
    # even when the last bits of a float sum differ between engines.
    if v[0] == "f":
        return ("f", float(f"{v[1]:.4g}"))
    if v[0] == "l":
        return ("l", tuple(_coarse(x) for x in v[1]))
    return v


def _sorted(rows) -> list[tuple]:
    return sorted(rows, key=lambda r: (tuple(_coarse(v) for v in r), r))


def rows_of_spark(df) -> list[tuple]:
    return _sorted(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> list[tuple]:
    return _sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    return len(got) == len(want) and all(
        len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)) for g, w in zip(got, want)
    )


def assert_same(df, folder: str, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_duck(duck(folder), sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not same_rows([g], [w])]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
