"""Moving the cleaning stream to a new checkpoint, without gaps or doubled rows.

A checkpoint can be lost, or stop fitting a changed job.  Each partition then
gets a start offset.  The first run cleans what lies below it, the second, on a
new checkpoint, everything from it on; so the two never share a message,
whatever order their timestamps are in.  Each run writes to its own folder of
the lake, ``run=1`` and ``run=2``, and can be stopped and started again.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeflow.functions.payloads import decode_json_fields
from swipeflow.operators.transactions import clean_transactions
from swipeflow.sinks.lakes import SinkGuardError, start_parquet_stream
from swipeflow.sources.topics import TopicSource, read_messages, stream_messages
from swipeflow.streaming.feeds import REPORT_FIELDS

Offsets = dict[str, dict[str, int]]


def offsets_at(messages: DataFrame, cutover: dt.datetime) -> Offsets:
    """Per topic and partition, the offset of the first message sent at ``cutover`` or later.

    A partition without such a message starts behind its last one.
    """
    found: Offsets = {}
    later = F.when(F.col("timestamp") >= F.lit(cutover), F.col("offset"))
    starts = messages.groupBy("topic", "partition").agg(F.coalesce(F.min(later), F.max("offset") + 1).alias("start"))
    for row in starts.collect():  # one row per partition
        found.setdefault(row["topic"], {})[str(row["partition"])] = row["start"]
    return found


def _start(offsets: Offsets) -> Column:
    """The start offset of a message's partition; one that is not listed starts at 0."""
    listed = F.from_json(F.lit(json.dumps(offsets)), "map<string,map<string,bigint>>")
    return F.coalesce(listed[F.col("topic")][F.col("partition").cast("string")], F.lit(0))


def _require_held(messages: DataFrame, offsets: Offsets) -> None:
    """Raise if a partition now begins behind its start offset."""
    lost = messages.groupBy("topic", "partition").agg(F.min("offset").alias("first")).where(F.col("first") > _start(offsets))
    gone = [f"{row['topic']}/{row['partition']}" for row in lost.collect()]
    if gone:
        raise SinkGuardError(f"the start offsets of {', '.join(sorted(gone))} are no longer in the topic")


def start_cutover_run(spark: SparkSession, source: TopicSource, offsets: Offsets, run: int, lake: str, checkpoint: str,
                      trigger: str | None = None, stop_if_lost: bool = False) -> StreamingQuery:
    """Clean the messages below the start offsets (``run`` 1) or from them on (``run`` 2).

    If the topic no longer holds a start offset, the second run goes on with the
    messages that are left, or raises with ``stop_if_lost``.
    """
    if run not in (1, 2):
        raise ValueError("a cutover has runs 1 and 2")
    if run == 2:
        source = replace(source, starting_offsets=json.dumps(offsets), fail_on_data_loss=stop_if_lost)
        if stop_if_lost and not source.brokers:
            _require_held(read_messages(spark, source), offsets)
    behind = F.col("offset") < _start(offsets)
    messages = stream_messages(spark, source).where(behind if run == 1 else ~behind)
    rows = clean_transactions(decode_json_fields(messages, REPORT_FIELDS, keep=("partition", "offset")))
    return start_parquet_stream(rows, f"{lake.rstrip('/')}/run={run}", checkpoint, trigger=trigger)


def read_cutover_lake(spark: SparkSession, lake: str) -> DataFrame:
    """The rows of both runs, with the number of the run that wrote them."""
    runs = [spark.read.parquet(f"{lake.rstrip('/')}/run={run}").withColumn("run", F.lit(run)) for run in (1, 2)]
    return runs[0].unionByName(runs[1])
