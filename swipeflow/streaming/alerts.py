"""Fraud alert table: one row per fraud-flagged message, merged idempotently.

Alerts are keyed by message coordinates (topic, partition, offset).  Each
micro-batch is deduplicated, stripped of keys the table already holds, and
appended; a replayed batch or an overlapping re-run therefore adds nothing.

The table is partitioned by topic and topic partition, and the existing keys
a batch is checked against are read only from the partitions the batch
touches and only from its lowest offset on (Parquet skips the older row
groups by their offset statistics), so a merge costs the size of the batch,
not of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeflow.functions.fields import is_fraud
from swipeflow.functions.payloads import decode_json_fields
from swipeflow.schemas import TOPIC_JSON
from swipeflow.sinks import paths
from swipeflow.sinks.lakes import SinkGuardError, trigger_options
from swipeflow.sources.topics import TopicSource, stream_messages

ALERT_KEYS = ["topic", "partition", "offset"]
ALERT_FIELDS = ["User", "Card", "Merchant_Name", "Amount"]
ALERT_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, "
    "User string, Card string, Merchant_Name string, Amount string"
)


def fraud_alerts(messages: DataFrame) -> DataFrame:
    """Coordinates, broker time and four decoded fields of messages flagged ``Yes``."""
    decoded = decode_json_fields(messages.where(F.col("topic") == TOPIC_JSON), ALERT_FIELDS + ["Is_Fraud"],
                                 keep=(*ALERT_KEYS, "timestamp"))
    return decoded.where(is_fraud()).select(*ALERT_KEYS, "timestamp", *ALERT_FIELDS)


def merge_alerts(alerts: DataFrame, table: str) -> None:
    """Insert alerts whose key the table does not hold yet."""
    spark = alerts.sparkSession
    batch = alerts.dropDuplicates(ALERT_KEYS).persist()
    new = batch
    try:
        if paths.exists(spark, table):
            # One row per topic partition in the batch: a few hundred at most.
            starts = batch.groupBy("topic", "partition").agg(F.min("offset").alias("lo")).collect()
            if starts:
                scope = reduce(lambda a, b: a | b, [
                    (F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"])
                    & (F.col("offset") >= r["lo"])
                    for r in starts
                ])
                held = spark.read.schema(ALERT_SCHEMA).parquet(table).where(scope).select(*ALERT_KEYS)
                new = new.join(held, ALERT_KEYS, "left_anti")
        new.write.mode("append").partitionBy("topic", "partition").parquet(table)
    finally:
        batch.unpersist()


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alert table's rows; none while the table holds no alert."""
    if not paths.exists(spark, table):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(table).select(*ALERT_KEYS, "timestamp", *ALERT_FIELDS)


def start_alert_merge(spark: SparkSession, source: TopicSource, table: str, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    """Stream fraud alerts into ``table``, merging each micro-batch by key."""
    if paths.qualified(spark, table) == paths.qualified(spark, checkpoint):
        raise SinkGuardError("the checkpoint must not be the alert table itself")

    def merge(batch: DataFrame, _epoch: int) -> None:
        merge_alerts(batch, table)

    return (
        fraud_alerts(stream_messages(spark, source)).writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )
