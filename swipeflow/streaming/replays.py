"""Replay removal: every distinct payload of the JSON topic once, with its first message.

A producer that restarts sends messages again, sometimes hours later.  Two
streams read the topic side by side.  One appends each payload the first time
it arrives; the other appends a payload's message only when it is the earliest
so far.  Both tell payloads apart by their SHA-256 digest, so the state holds
digests and message coordinates but no payloads, and a replay adds no row to
either output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeflow.functions.payloads import payload_text
from swipeflow.schemas import TOPIC_JSON
from swipeflow.sinks.lakes import start_parquet_stream
from swipeflow.sinks.results import read_result_log, start_result_log, state_partitions_of
from swipeflow.sources.topics import TopicSource, stream_messages


def _sent(messages: DataFrame) -> DataFrame:
    """JSON-topic messages with a payload, and the payload's digest."""
    filled = (F.col("topic") == TOPIC_JSON) & (F.octet_length("value") > 0)
    return messages.where(filled).withColumn("digest", F.unhex(F.sha2("value", 256)))


def new_payloads(messages: DataFrame) -> DataFrame:
    """Each payload the first time it arrives: ``digest`` and ``payload``."""
    return _sent(messages).dropDuplicates(["digest"]).select("digest", payload_text("value").alias("payload"))


def first_sends(messages: DataFrame) -> DataFrame:
    """Coordinates of each payload's earliest message, whenever a batch brings an earlier one.

    Earliest means least timestamp, then partition, then offset.  Every message
    carries the time of its batch, which stays the same if the batch runs
    again; the earliest message is news only if it came with the current batch.
    """
    send = F.struct("timestamp", "partition", "offset", F.current_timestamp().alias("batch"))
    first = _sent(messages).select("digest", send.alias("send")).groupBy("digest").agg(F.min("send").alias("send"))
    return first.where(F.col("send.batch") == F.current_timestamp()).select(
        "digest", *[F.col(f"send.{c}").alias(c) for c in ("partition", "offset", "timestamp")]
    )


def start_replay_removal(spark: SparkSession, source: TopicSource, out: str, checkpoint: str,
                         trigger: str | None = None, state_partitions: int | None = None) -> list[StreamingQuery]:
    """Start both streams into folders under ``out``, each with its own checkpoint."""
    with state_partitions_of(spark, state_partitions):
        payloads = start_parquet_stream(new_payloads(stream_messages(spark, source)), f"{out}/payloads",
                                        f"{checkpoint}/payloads", trigger=trigger)
    sends = start_result_log(first_sends(stream_messages(spark, source)), f"{out}/sends", f"{checkpoint}/sends",
                             ["digest"], trigger=trigger, state_partitions=state_partitions)
    return [payloads, sends]


def read_first_payloads(spark: SparkSession, out: str) -> DataFrame:
    """Every payload that both streams have reached, with its earliest message."""
    sends = read_result_log(spark, f"{out}/sends", ["digest"])
    return sends.join(spark.read.parquet(f"{out}/payloads"), "digest").drop("digest")
