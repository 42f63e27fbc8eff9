"""Operators over report-lake lines: folder layout and stored totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeflow.functions.fields import place_name, plain_amount, sum_plain_amounts


def lake_folder(part_file: str = "part_file") -> Column:
    """The folder of a stored file: its path without the last element ("" when flat)."""
    return F.regexp_extract(F.col(part_file), r"^(.*)/[^/]*$", 1)


def lake_folder_stats(lines: DataFrame, small_below: int = 4) -> DataFrame:
    """Files, lines, small files and the largest file's line count per folder."""
    per_file = lines.groupBy(lake_folder().alias("folder"), "part_file").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_file.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n").cast("long").alias("lines"),
        F.count(F.when(F.col("n") < small_below, 1)).alias("small_files"),
        F.max("n").alias("max_lines"),
    )


def _figures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("lines"),
        sum_plain_amounts().alias("amount_total"),
        F.count(F.when(plain_amount().isNull(), 1)).alias("null_amounts"),
    ]


def _totals(lines: DataFrame, keys: list[Column], online: bool) -> DataFrame:
    aggs = _figures()
    if online:
        aggs.append(F.count(F.when(F.col("Merchant_City") == "ONLINE", 1)).alias("online_lines"))
    return lines.groupBy(*keys).agg(*aggs)


def report_monthly_totals(lines: DataFrame) -> DataFrame:
    """Lines, converted total, unreadable amounts and online lines per stored year and month."""
    return _totals(lines, [F.col("Year").alias("year"), F.col("Month").alias("month")], online=True)


def report_daily_totals(lines: DataFrame) -> DataFrame:
    """Lines, converted total and unreadable amounts per stored date label."""
    return _totals(lines, [F.col("Transaction_Date").alias("transaction_date")], online=False)


def report_totals_by_place(lines: DataFrame) -> DataFrame:
    """Lines, converted total and unreadable amounts per city, per state and for all lines.

    ``level`` tells the three kinds of rows apart.  Letter case and
    surrounding white space of the names do not matter; a missing name is "".
    """
    places = lines.select(
        F.coalesce(place_name("Merchant_State"), F.lit("")).alias("state"),
        F.coalesce(place_name("Merchant_City"), F.lit("")).alias("city"),
        "Amount",
    )
    level = F.when(F.grouping("state") == 1, "all").when(F.grouping("city") == 1, "state").otherwise("city")
    totals = places.rollup("state", "city").agg(level.alias("level"), *_figures())
    return totals.select("level", "state", "city", "lines", "amount_total", "null_amounts")
