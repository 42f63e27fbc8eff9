"""One typed transaction history from all three payload formats.

Every message is decoded by its topic's format into the same fields and read
once.  The stream appends typed transactions and unreadable messages to two
folders of one file sink, so a single checkpoint covers both: after a stop each
message is still written exactly once, to one side or the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeflow.functions.fields import event_time, signed_amount
from swipeflow.functions.payloads import DELIMITED_OPTIONS, json_object_text, payload_text
from swipeflow.schemas import (
    TOPIC_DELIMITED,
    TOPIC_JSON,
    TOPIC_SPACED,
    TXN_COLUMNS,
    TXN_JSON_KEYS,
    TXN_SPACED_KEYS,
    text_struct,
)
from swipeflow.sinks.lakes import start_parquet_stream
from swipeflow.sources.topics import TopicSource, stream_messages

COORDINATES = ["topic", "partition", "offset"]
HISTORY_COLUMNS = [
    *COORDINATES, "user", "card", "event_time", "amount", "merchant_name", "merchant_city", "mcc", "is_fraud",
]
#: Folders of the sink.
READABLE, UNREADABLE = "history", "quarantine"


def decode_by_topic(messages: DataFrame) -> DataFrame:
    """Message coordinates, ``value``, and the 15 transaction fields in the format of the message's topic."""
    fields = text_struct(TXN_COLUMNS)

    def from_object(keys: list[str]) -> Column:
        return F.from_json(json_object_text("value"), text_struct(keys)).cast(fields)

    names = ", ".join(f"`{c}` STRING" for c in TXN_COLUMNS)
    fields_of = (
        F.when(F.col("topic") == TOPIC_JSON, from_object(TXN_JSON_KEYS))
        .when(F.col("topic") == TOPIC_SPACED, from_object(TXN_SPACED_KEYS))
        .when(F.col("topic") == TOPIC_DELIMITED, F.from_csv(payload_text("value"), names, DELIMITED_OPTIONS))
    )
    return messages.select(*COORDINATES, "value", fields_of.alias("txn")).select(*COORDINATES, "value", "txn.*")


def typed_history(messages: DataFrame) -> DataFrame:
    """The history's columns, the payload ``value`` of unreadable messages, and the ``outcome``.

    A message is readable if its time and amount are.  Empty text is null.
    """
    decoded = decode_by_topic(messages)
    label = F.lower(F.trim(F.col("Is_Fraud")))
    typed = decoded.select(
        *COORDINATES,
        *[F.nullif(F.col(c), F.lit("")).alias(c.lower()) for c in ("User", "Card")],
        event_time().alias("event_time"), signed_amount().alias("amount"),
        *[F.nullif(F.col(c), F.lit("")).alias(c.lower()) for c in ("Merchant_Name", "Merchant_City", "MCC")],
        F.when(label == "yes", True).when(label == "no", False).alias("is_fraud"), "value",
    )
    readable = F.col("event_time").isNotNull() & F.col("amount").isNotNull()
    return typed.select(
        *HISTORY_COLUMNS, F.when(~readable, F.col("value")).alias("value"),
        F.when(readable, READABLE).otherwise(UNREADABLE).alias("outcome"),
    )


def start_history_stream(spark: SparkSession, source: TopicSource, out: str, checkpoint: str,
                         trigger: str | None = None) -> StreamingQuery:
    """Stream messages of all formats into the history and the quarantine under ``out``."""
    return start_parquet_stream(
        typed_history(stream_messages(spark, source)), out, checkpoint, trigger=trigger, partition_by=("outcome",)
    )


def _stored(spark: SparkSession, out: str, outcome: str) -> DataFrame:
    types = "topic string, partition int, offset long, user string, card string, event_time timestamp_ntz, amount double, " \
        "merchant_name string, merchant_city string, mcc string, is_fraud boolean, value binary, outcome string"
    return spark.read.schema(types).parquet(out).where(F.col("outcome") == outcome)


def read_history(spark: SparkSession, out: str) -> DataFrame:
    """The typed transactions stored under ``out``."""
    return _stored(spark, out, READABLE).select(*HISTORY_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Coordinates and payload of the unreadable messages stored under ``out``."""
    return _stored(spark, out, UNREADABLE).select(*COORDINATES, "value")
