"""Message sources: a Kafka topic, or a folder of Parquet files in Kafka's row shape.

Both yield rows shaped like Spark's Kafka source (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``), so
every decoder and job downstream is the same for either.  The Kafka source
needs the ``spark-sql-kafka-0-10`` package on the cluster's class path.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeflow.schemas import MESSAGE
from swipeflow.sinks.paths import exists, is_file


@dataclass(frozen=True)
class TopicSource:
    """Where messages come from.

    ``brokers`` set means Kafka (``topics`` subscribed by name); otherwise
    ``path`` is a folder (or a folder plus ``file_glob``) of Parquet files in
    Kafka's row shape, and ``topics`` filters the rows.  ``spread`` asks for
    at least that many parallel tasks per micro-batch: Kafka splits offset
    ranges (``minPartitions``); files, which split no finer than a row
    group, are redistributed round-robin before any decoding.
    """

    topics: tuple[str, ...] = ()
    brokers: str | None = None
    path: str | None = None
    file_glob: str | None = None
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = True
    max_per_trigger: int | None = None
    min_partitions: int | None = None
    spread: int | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)

    def kafka_reader_options(self) -> dict[str, str]:
        """Options for ``readStream.format("kafka")``."""
        opts = {
            "kafka.bootstrap.servers": self.brokers or "",
            "subscribe": ",".join(self.topics),
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.max_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_per_trigger)
        if self.min_partitions or self.spread:
            opts["minPartitions"] = str(self.min_partitions or self.spread)
        opts.update(self.kafka_options)
        return opts


def table_topic(folder: str, table: str = "txn_messages", topics: tuple[str, ...] = (),
                **kwargs) -> TopicSource:
    """A topic stand-in backed by one Parquet table in a folder of tables."""
    return TopicSource(topics=topics, path=folder, file_glob=f"{table}.parquet", **kwargs)


def _folder_form(spark: SparkSession, source: TopicSource) -> TopicSource:
    # A file stream watches a folder; a single file is watched as its folder
    # filtered to that file name, and a table written as a folder of part
    # files is watched as that folder.
    if source.file_glob and source.path and not any(ch in source.file_glob for ch in "*?[{"):
        whole = f"{source.path.rstrip('/')}/{source.file_glob}"
        if exists(spark, whole) and not is_file(spark, whole):
            return replace(source, path=whole, file_glob=None)
    if source.file_glob is None and source.path and is_file(spark, source.path):
        folder, _, name = source.path.rstrip("/").rpartition("/")
        return replace(source, path=folder, file_glob=name)
    return source


def stream_messages(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Messages as a streaming DataFrame, from Kafka or from the file stand-in.

    Files are picked up once each, in arrival order; ``max_per_trigger``
    bounds the files (or Kafka offsets) per micro-batch.
    """
    if source.brokers:
        return spark.readStream.format("kafka").options(**source.kafka_reader_options()).load()
    source = _folder_form(spark, source)
    reader = spark.readStream.schema(MESSAGE)
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    if source.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_per_trigger)
    df = reader.parquet(source.path)
    if source.topics:
        df = df.where(F.col("topic").isin(*source.topics))
    if source.spread:
        df = df.repartition(source.spread)
    return df


def read_messages(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Messages as a batch DataFrame (everything currently in the topic)."""
    if source.brokers:
        opts = source.kafka_reader_options()
        opts.pop("maxOffsetsPerTrigger", None)
        if opts.get("startingOffsets") == "latest":
            opts["startingOffsets"] = "earliest"
        return spark.read.format("kafka").options(**opts).load()
    source = _folder_form(spark, source)
    reader = spark.read.schema(MESSAGE)
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    df = reader.parquet(source.path)
    if source.topics:
        df = df.where(F.col("topic").isin(*source.topics))
    return df


def read_messages_since(spark: SparkSession, source: TopicSource, start: dt.datetime) -> DataFrame:
    """Messages as a batch, without most of those sent before ``start``.

    Kafka begins each partition at the first message of that time or later.
    Late messages can follow at any offset, so reading goes on to the end.
    """
    if not source.brokers:
        return read_messages(spark, source).where(F.col("timestamp") >= F.lit(start))
    since = {
        "startingTimestamp": str(int(start.timestamp() * 1000)),
        "startingOffsetsByTimestampStrategy": "latest",
    }
    return read_messages(spark, replace(source, kafka_options=source.kafka_options | since))
