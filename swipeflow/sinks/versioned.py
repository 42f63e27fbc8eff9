"""A file lake whose days can be replaced one by one, without a moment in between.

Every write goes to a new ``run=N`` folder, which holds the complete rows of the
days it names.  The list of days is written last; only with it does the run
count, for all its days at once.  Readers take each day from the latest run that
names it.  So a write that stops midway changes nothing and can simply run
again, and days that a write doesn't name are never read or copied.

Older runs stay until the lake's own housekeeping removes them.  One writer at
a time may add a run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipeflow.sinks import paths

MICROS_PER_DAY = 86_400_000_000


def utc_day(time: Column) -> Column:
    """The day of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / MICROS_PER_DAY).cast("int"))


def _runs(spark: SparkSession, lake: str) -> list[int]:
    """Numbers of all runs, finished or not, in order."""
    return sorted(int(name.removeprefix("run=")) for name in paths.list_dirs(spark, lake) if name.startswith("run="))


def _folder(lake: str, run: int) -> str:
    return f"{lake.rstrip('/')}/run={run}"


def day_versions(spark: SparkSession, lake: str) -> dict[dt.date, int]:
    """The run that holds the current rows of each day."""
    current = {}
    for run in _runs(spark, lake):
        days = f"{_folder(lake, run)}/days"
        if paths.exists(spark, f"{days}/_SUCCESS"):
            # One row per day that the run replaced.
            current |= {row["day"]: run for row in spark.read.schema("day date").parquet(days).collect()}
    return current


def replace_days(rows: DataFrame, lake: str, time: str, days: Iterable[dt.date]) -> None:
    """Make ``rows`` the complete contents of ``days``; a day without rows becomes empty.

    ``time`` names the column of instants that give each row its day; a row of
    a day not listed raises.
    """
    spark, days = rows.sparkSession, list(days)
    run = _folder(lake, max(_runs(spark, lake), default=0) + 1)
    day = utc_day(F.col(time))
    checked = F.when(day.isin(days), day).otherwise(F.raise_error(F.concat(F.lit("a row lies outside the days to replace: "), day.cast("string"))))
    rows.withColumn("day", checked.cast("date")).write.partitionBy("day").parquet(f"{run}/rows")
    spark.createDataFrame([(day,) for day in days], "day date").coalesce(1).write.parquet(f"{run}/days")


def read_days(spark: SparkSession, lake: str, schema: StructType, days: Iterable[dt.date] | None = None) -> DataFrame:
    """Current rows of the given days, or of all; other days' files are not opened."""
    current, wanted = day_versions(spark, lake), None if days is None else set(days)
    stored = {run: set(paths.list_dirs(spark, f"{_folder(lake, run)}/rows")) for run in set(current.values())}
    found = [
        f"{_folder(lake, run)}/rows/day={day}"
        for day, run in current.items()
        if (wanted is None or day in wanted) and f"day={day}" in stored[run]
    ]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)
