"""The unified transaction history, built by a stream over all topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipeflow.plans.streams import drain
from swipeflow.schemas import TOPIC_DELIMITED, TOPIC_JSON, TOPIC_SPACED
from swipeflow.session import fresh_dir
from swipeflow.sources.topics import table_topic
from swipeflow.streaming.history import read_history, start_history_stream


def unified_transaction_history(spark: SparkSession, folder: str) -> DataFrame:
    """All topics' transactions with real times and signed amounts; unreadable messages go to a quarantine."""
    work = fresh_dir(spark, "transaction-history")
    topics = table_topic(folder, topics=(TOPIC_JSON, TOPIC_SPACED, TOPIC_DELIMITED))
    drain(start_history_stream(spark, topics, f"{work}/out", f"{work}/checkpoint", trigger="availableNow"))
    return read_history(spark, f"{work}/out")
