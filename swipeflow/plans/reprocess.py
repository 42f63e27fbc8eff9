"""Repair of a report lake: clean one broker time range again and replace only its rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from swipeflow.functions.payloads import decode_json_fields
from swipeflow.operators.transactions import clean_transactions
from swipeflow.schemas import CONVERSION_RATE, REPORT_COLUMNS
from swipeflow.sinks.versioned import read_days, replace_days
from swipeflow.sources.topics import TopicSource, read_messages_since
from swipeflow.streaming.feeds import REPORT_FIELDS

COORDINATES = ["partition", "offset", "timestamp"]
LAKE_SCHEMA = StructType(
    [StructField("partition", IntegerType()), StructField("offset", LongType()), StructField("timestamp", TimestampType())]
    + [StructField(c, FloatType() if c == "Amount" else StringType()) for c in REPORT_COLUMNS]
    + [StructField("reprocessed", BooleanType())]
)


def located_report_rows(messages: DataFrame, reprocessed: bool, rate: int = CONVERSION_RATE) -> DataFrame:
    """Cleaned report rows with the coordinates and time of their messages."""
    decoded = decode_json_fields(messages, REPORT_FIELDS, keep=tuple(COORDINATES))
    cleaned = clean_transactions(decoded, rate=rate).withColumn("reprocessed", F.lit(reprocessed))
    return cleaned.select(*LAKE_SCHEMA.names)


def in_range(start: dt.datetime, end: dt.datetime) -> Column:
    """Whether a message's own time lies in the range; the end is excluded."""
    return (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))


def days_of_range(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    """Days in UTC that a range touches."""
    first = start.astimezone(dt.timezone.utc).date()
    last = (end.astimezone(dt.timezone.utc) - dt.timedelta(microseconds=1)).date()
    return [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]


def reprocess_range(spark: SparkSession, source: TopicSource, lake: str, start: dt.datetime, end: dt.datetime) -> None:
    """Clean the messages of a time range again and put their rows in place of the old ones.

    The range counts by each message's own time, wherever its offset lies.
    Only the days that it touches are written anew; on these, rows outside the
    range are kept as they are.  Running it again, also after a stop or over an
    overlapping range, gives the same report rows.
    """
    if start.tzinfo is None or end.tzinfo is None or start >= end:
        raise ValueError("a range needs two times with a time zone, the earlier one first")
    days = days_of_range(start, end)
    fresh = located_report_rows(read_messages_since(spark, source, start).where(in_range(start, end)), reprocessed=True)
    kept = read_days(spark, lake, LAKE_SCHEMA, days).where(~in_range(start, end))
    replace_days(kept.union(fresh), lake, "timestamp", days)


def repaired_rows(spark: SparkSession, lake: str) -> DataFrame:
    """The lake's rows by partition and offset, with a mark on those cleaned again."""
    return read_days(spark, lake, LAKE_SCHEMA).select("partition", "offset", *REPORT_COLUMNS, "reprocessed")
