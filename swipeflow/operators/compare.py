"""Comparing what a job wrote with what it should have written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_digest(rows: DataFrame) -> tuple[int, int]:
    """Number of rows and the sum of their hashes: equal for equal rows in any order, repeats counted."""
    total = F.coalesce(F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")), F.lit(0))
    return tuple(int(n) for n in rows.agg(F.count(F.lit(1)), total).first())


def require_same_rows(found: DataFrame, expected: DataFrame, what: str) -> None:
    """Raise if the two don't hold the same rows equally often."""
    got, want = row_digest(found.select(*expected.columns)), row_digest(expected)
    if got != want:
        raise RuntimeError(f"{what} holds {got[0]} rows, expected {want[0]}" + (" of other content" if got[0] == want[0] else ""))
