"""Streaming and batch writers for the CSV and text lakes.

Streaming writers are Spark's file sinks: each micro-batch's files are listed
in the sink's own log before the batch is committed in the checkpoint, so a
restarted query writes every message exactly once and readers never see a
half-written batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swipeflow.sinks import paths
from swipeflow.sources.files import LAKE_CSV_OPTIONS

SINK_LOG = "_spark_metadata"


class SinkGuardError(RuntimeError):
    """Raised instead of starting a job that would lose or destroy data."""


def trigger_options(trigger: str | None) -> dict:
    """``writeStream.trigger`` keywords: ``"availableNow"``, ``"once"``, an interval, or default."""
    if trigger is None:
        return {}
    if trigger == "availableNow":
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


def guard_new_checkpoint(spark: SparkSession, sink_path: str, checkpoint: str) -> None:
    """Refuse a fresh checkpoint on a sink that already has a commit log.

    A new checkpoint restarts batch numbering at 0 while the sink's log
    remembers batches already written, so the file sink would silently skip
    those batch numbers and drop their messages.
    """
    has_log = paths.exists(spark, f"{sink_path.rstrip('/')}/{SINK_LOG}")
    fresh = not paths.exists(spark, f"{checkpoint.rstrip('/')}/commits")
    if has_log and fresh:
        raise SinkGuardError(
            f"sink {sink_path} already has a log but checkpoint {checkpoint} is new; "
            "resume with the sink's own checkpoint or write to an empty folder"
        )
    if paths.qualified(spark, sink_path) == paths.qualified(spark, checkpoint):
        raise SinkGuardError("the checkpoint must not be the sink folder itself")


def start_csv_stream(df: DataFrame, path: str, checkpoint: str, header: bool = True,
                     partition_by: tuple[str, ...] = (), trigger: str | None = None,
                     files_per_batch: int | None = None, query_name: str | None = None) -> StreamingQuery:
    """Append each micro-batch as CSV files under ``path``.

    ``partition_by`` writes ``Col=value`` folders and leaves those columns out
    of the files.  ``files_per_batch`` coalesces each batch (one file per
    batch and folder with 1); by default every task writes its own file, so
    parsing stays parallel.
    """
    guard_new_checkpoint(df.sparkSession, path, checkpoint)
    if files_per_batch:
        df = df.coalesce(files_per_batch)
    writer = (
        df.writeStream.format("csv")
        .outputMode("append")
        .options(**LAKE_CSV_OPTIONS)
        .option("header", header)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_text_stream(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                      query_name: str | None = None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append one line per row under ``path``: the one text column besides those in ``partition_by``."""
    guard_new_checkpoint(df.sparkSession, path, checkpoint)
    writer = (
        df.writeStream.format("text")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_parquet_stream(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                         partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append each micro-batch as Parquet files under ``path``."""
    guard_new_checkpoint(df.sparkSession, path, checkpoint)
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def start_console(df: DataFrame, rows: int = 20, trigger: str | None = None) -> StreamingQuery:
    """Echo each micro-batch's first ``rows`` rows on the driver's console, for watching a feed."""
    return (
        df.writeStream.format("console").outputMode("append").option("numRows", rows)
        .option("truncate", False).trigger(**trigger_options(trigger)).start()
    )


def running_sink_paths(spark: SparkSession) -> list[str]:
    """Paths of file sinks of the streaming queries active in this session."""
    found = []
    for q in spark.streams.active:
        progress = q.lastProgress or {}
        desc = (progress.get("sink") or {}).get("description", "")
        if desc.startswith("FileSink[") and desc.endswith("]"):
            found.append(desc[len("FileSink["):-1])
    return found


def guard_compaction_target(spark: SparkSession, source: str, target: str) -> None:
    """Refuse a compaction target that equals or overlaps its source or a running sink.

    Overwriting a folder that is also being read empties it before the read
    happens; overwriting a live sink removes files its log still lists.
    """
    if paths.overlaps(spark, source, target):
        raise SinkGuardError(f"compaction target {target} overlaps its source {source}")
    if paths.exists(spark, f"{target.rstrip('/')}/_spark_metadata"):
        raise SinkGuardError(f"compaction target {target} holds the log of a stream")
    for sink in running_sink_paths(spark):
        if paths.overlaps(spark, sink, target):
            raise SinkGuardError(f"compaction target {target} overlaps running sink {sink}")


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite",
              partition_by: tuple[str, ...] = ()) -> None:
    """Batch write in the lake's CSV dialect."""
    writer = df.write.mode(mode).options(**LAKE_CSV_OPTIONS).option("header", header)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
