"""Quarantine streams: set bad messages aside while clean ones go on.

Two independent streaming queries read the same topic, each with its own
checkpoint: one appends every unreadable message, with its reason, to a
quarantine folder; the other cleans only the readable messages into the
report lake.  Each is exactly-once on its own, so a failure of one never
blocks or duplicates the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeflow.operators.messages import quarantine_reasons, readable_messages
from swipeflow.schemas import TOPIC_JSON, TOPIC_SPACED, TXN_SPACED_KEYS
from swipeflow.sinks.lakes import start_csv_stream, start_parquet_stream
from swipeflow.sources.topics import TopicSource, stream_messages
from swipeflow.streaming.feeds import cleaned_messages

QUARANTINED = "topic string, `partition` int, offset bigint, reason string, payload string"


def start_quarantine_stream(spark: SparkSession, source: TopicSource, quarantine: str, checkpoint: str,
                            trigger: str | None = None) -> StreamingQuery:
    """Append bad JSON-topic messages (coordinates, reason, payload) to ``quarantine``."""
    bad = quarantine_reasons(stream_messages(spark, source))
    return start_parquet_stream(bad, quarantine, checkpoint, trigger=trigger)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Every message set aside so far."""
    return spark.read.schema(QUARANTINED).parquet(quarantine)


def start_readable_clean_stream(spark: SparkSession, source: TopicSource, lake: str, checkpoint: str,
                                trigger: str | None = "5 seconds") -> StreamingQuery:
    """Clean only messages that pass the quarantine checks into the report lake, from both JSON topics."""
    readable = readable_messages(stream_messages(spark, source))
    rows = cleaned_messages(readable.where(F.col("topic") == TOPIC_JSON)).union(
        cleaned_messages(readable.where(F.col("topic") == TOPIC_SPACED), keys=TXN_SPACED_KEYS)
    )
    return start_csv_stream(rows, lake, checkpoint, header=True, trigger=trigger)
