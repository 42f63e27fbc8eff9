"""Top-k rows per group without funnelling a large group through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", spread_col: str | None = None,
                    buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    Ranking a group with a window sends the whole group to one task.  When
    ``spread_col`` is given, rows are first ranked inside ``buckets`` hash
    slices of each group (so a hot group is split over many tasks) and only
    the ``k`` best of each slice meet in the final ranking, which then sees
    at most ``k * buckets`` rows per group.  ``order`` must be a total order
    for the result to be deterministic.
    """
    if spread_col is not None:
        salt = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets))
        local = Window.partitionBy(*group_cols, salt).orderBy(*order)
        df = (
            df.withColumn("_slice", salt)
            .withColumn("_local", F.row_number().over(local))
            .where(F.col("_local") <= k)
            .drop("_slice", "_local")
        )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
