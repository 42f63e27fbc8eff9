"""Stateful streaming monitors: windowed counts and running totals.

Each function turns a message stream into a streaming aggregation.  None of
them sets a watermark: every message counts however late it arrives, so the
state keeps one row per key (topic window, hour, merchant, month or
partition).  Run them with :func:`swipeflow.sinks.results.start_result_log`,
which writes only the keys that changed in each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeflow.functions.fields import event_time, is_fraud, is_legit
from swipeflow.functions.payloads import decode_json, decode_json_fields
from swipeflow.schemas import TOPIC_JSON, TXN_COLUMNS
from swipeflow.streaming.feeds import cleaned_messages

# Relative standard deviation asked of the distinct-payload estimate: small
# hourly counts need the fine register array (64K registers, about 48 KB of
# state per hour) to stay well inside a 6% error.
DISTINCT_RSD = 0.005


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def topic_window_counts(messages: DataFrame, width: str = "10 minutes") -> DataFrame:
    """Messages and payload bytes per topic and broker-time window."""
    w = F.window("timestamp", width)
    out = messages.groupBy("topic", w.alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("payload_bytes"),
    )
    return out.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "messages", "payload_bytes")


def fraud_share_hourly(messages: DataFrame) -> DataFrame:
    """Per broker hour: all, fraud, legitimate and unreadable JSON messages."""
    decoded = decode_json(messages.where(F.col("topic") == TOPIC_JSON), keep=("timestamp",))
    unreadable = F.coalesce(*[F.col(c) for c in TXN_COLUMNS]).isNull()
    out = decoded.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        _count_if(is_fraud()).alias("fraud"),
        _count_if(is_legit()).alias("legit"),
        _count_if(unreadable).alias("unreadable"),
    )
    return out.select(F.col("w.start").alias("window_start"), "messages", "fraud", "legit", "unreadable")


def merchant_running_totals(messages: DataFrame) -> DataFrame:
    """Cleaned-row count and converted total per merchant name."""
    rows = cleaned_messages(messages.where(F.col("topic") == TOPIC_JSON), extra_fields=("Merchant_Name",))
    return rows.groupBy(F.col("Merchant_Name").alias("merchant_name")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.col("Amount").cast("double")), F.lit(0.0)).alias("converted_total"),
    )


def monthly_report_totals(messages: DataFrame) -> DataFrame:
    """Cleaned rows, converted total and unreadable amounts per decoded year and month."""
    rows = cleaned_messages(messages.where(F.col("topic") == TOPIC_JSON))
    return rows.groupBy(F.col("Year").alias("year"), F.col("Month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.col("Amount").cast("double")), F.lit(0.0)).alias("converted_total"),
        _count_if(F.col("Amount").isNull()).alias("null_amounts"),
    )


def partition_progress(messages: DataFrame) -> DataFrame:
    """Messages read, offset range and newest broker time per topic partition."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.max("timestamp").alias("last_time"),
    )


def distinct_payloads_hourly(messages: DataFrame) -> DataFrame:
    """Messages and estimated distinct payloads per broker hour of the JSON topic."""
    m = messages.where((F.col("topic") == TOPIC_JSON) & F.col("value").isNotNull())
    out = m.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("value", DISTINCT_RSD).alias("distinct_estimate"),
    )
    return out.select(F.col("w.start").alias("window_start"), "messages", "distinct_estimate")


def card_events(messages: DataFrame) -> DataFrame:
    """(user, card, event time) of every JSON message with a readable card and time."""
    decoded = decode_json_fields(messages.where(F.col("topic") == TOPIC_JSON),
                                 ["User", "Card", "Year", "Month", "Day", "Time"])
    return decoded.select(
        F.col("User").alias("user"), F.col("Card").alias("card"), event_time().alias("event_time")
    ).where(F.col("user").isNotNull() & F.col("card").isNotNull() & F.col("event_time").isNotNull())
