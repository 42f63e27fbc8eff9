"""Data handed on to others: an export without cardholders, and the report lake as a typed lake."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeflow.functions.fields import NUMBER_PATTERN, int_field
from swipeflow.operators.pseudonyms import pseudonymise
from swipeflow.schemas import TXN_COLUMNS
from swipeflow.session import fresh_dir, table_path
from swipeflow.sinks import paths
from swipeflow.sinks.lakes import SinkGuardError
from swipeflow.sources.files import read_table

SECRET_VARIABLE = "SWIPEFLOW_EXPORT_SECRET"
TYPED_REPORT = "transaction_date date, event_time timestamp_ntz, amount double, merchant_city string, " \
    "merchant_state string, is_fraud string, year int, month int"
TYPED_COLUMNS = ["transaction_date", "event_time", "year", "month", "amount", "merchant_city", "merchant_state", "is_fraud"]


def pseudonymised_export(spark: SparkSession, folder: str) -> DataFrame:
    """Store all transactions with tokens for cardholders and cards; return the export.

    The secret comes from the environment variable ``SWIPEFLOW_EXPORT_SECRET``.
    Without it the run draws a secret that nobody keeps: rows can then be
    linked within this export, but not with others.
    """
    secret = os.environ.get(SECRET_VARIABLE) or secrets.token_hex()
    out = f"{fresh_dir(spark, 'pseudonymised')}/transactions"
    pseudonymise(read_table(spark, table_path(folder, "card_txn"), TXN_COLUMNS), secret).write.parquet(out)
    return spark.read.parquet(out)


def _calendar(year: Column, month: Column) -> tuple[Column, Column]:
    """Year and month as integers if they are four digits and 1 to 12, else null."""
    number = int_field(month)
    return F.when(F.trim(year).rlike(r"^[0-9]{4}\z"), int_field(year)), F.when(number.between(1, 12), number)


def typed_report(lines: DataFrame) -> DataFrame:
    """Report lines with real dates, times and numbers.

    A line without a readable date takes its year and month from its folder,
    or, in a flat file, from its own fields.  No line is left out.
    """
    parts = F.split("Transaction_Date", "/")
    day, month, year = (F.when(F.size(parts) == 3, int_field(F.get(parts, i))) for i in range(3))
    clock = F.regexp_extract_all("Time", F.lit(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"), 0)
    hour, minute, second = (F.get(F.split(F.get(clock, F.lit(0)), ":"), i).cast("int") for i in range(3))
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    in_folder = [F.nullif(F.regexp_extract("part_file", rf"(?:^|/){name}=([^/]*)/", 1), F.lit("")) for name in ("Year", "Month")]
    stored_year, stored_month = _calendar(F.coalesce(in_folder[0], "Year"), F.coalesce(in_folder[1], "Month"))
    amount = F.trim("Amount")
    return lines.select(
        midnight.cast("date").alias("transaction_date"),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second).alias("event_time"),
        F.when(midnight.isNull(), stored_year).otherwise(year).alias("year"),
        F.when(midnight.isNull(), stored_month).otherwise(month).alias("month"),
        F.when(amount.rlike(NUMBER_PATTERN), amount).try_cast("double").alias("amount"),
        F.col("Merchant_City").alias("merchant_city"), F.col("Merchant_State").alias("merchant_state"),
        F.col("Is_Fraud").alias("is_fraud"),
    )


def read_typed_report(spark: SparkSession, lake: str) -> DataFrame:
    """The typed report lake; conditions on year and month open only the matching folders."""
    return spark.read.schema(TYPED_REPORT).parquet(lake).select(*TYPED_COLUMNS)


def migrate_report_lake(lines: DataFrame, target: str) -> int:
    """Write report lines to a new typed lake in ``year=``/``month=`` folders; returns their number.

    Rows are gathered by month before writing, with large months split, so
    folders hold few files.  Raises if ``target`` exists or ends up with
    another number of lines than the source has.
    """
    spark = lines.sparkSession
    if paths.exists(spark, target):
        raise SinkGuardError(f"the target {target} already exists")
    typed_report(lines).hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(target)
    source, stored = lines.count(), read_typed_report(spark, target).count()
    if source != stored:
        raise RuntimeError(f"{target} holds {stored} lines, but the source has {source}")
    return stored


def report_lake_migration(spark: SparkSession, folder: str) -> DataFrame:
    """The whole report lake, moved from its mixed folders into one typed lake."""
    target = f"{fresh_dir(spark, 'typed-report')}/lake"
    migrate_report_lake(read_table(spark, table_path(folder, "report_lake")), target)
    return read_typed_report(spark, target)


_DATE = "string_split(\"Transaction_Date\", '/')"
_FROM = "coalesce(nullif(regexp_extract(part_file, '(^|/){0}=([^/]*)/', 2), ''), \"{0}\")"
REPORT_LAKE_MIGRATION_SQL = f"""
WITH l AS (
  SELECT *, CASE WHEN len({_DATE}) = 3 THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(trim({_DATE}[3]) AS INTEGER),
           TRY_CAST(trim({_DATE}[2]) AS INTEGER), TRY_CAST(trim({_DATE}[1]) AS INTEGER)) AS DATE) END AS d,
         {_FROM.format("Year")} AS y, {_FROM.format("Month")} AS m
  FROM report_lake
)
SELECT d, CASE WHEN regexp_full_match("Time", '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN d + CAST(lpad("Time", 8, '0') AS TIME) END,
       CASE WHEN d IS NOT NULL THEN year(d) WHEN regexp_full_match(trim(y), '[0-9]{{4}}') THEN CAST(trim(y) AS INTEGER) END,
       CASE WHEN d IS NOT NULL THEN month(d) WHEN TRY_CAST(trim(m) AS INTEGER) BETWEEN 1 AND 12 THEN CAST(trim(m) AS INTEGER) END,
       TRY_CAST("Amount" AS DOUBLE), "Merchant_City", "Merchant_State", "Is_Fraud"
FROM l
"""
