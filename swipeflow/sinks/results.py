"""A keyed result log for streaming aggregations.

A streaming aggregation in update mode emits, per micro-batch, only the keys
whose result changed.  Each batch is written to its own ``epoch=N`` folder,
overwriting that folder if the batch is replayed after a failure, so the log
is exactly-once without any transactional table format.  Readers resolve the
current result as the newest row of every key.

Every so many batches the newest rows are folded into one ``folded-N`` folder.
Readers start from the last of these and open only the batches after it, so
reading stays cheap however long the stream runs.  Folders that a later fold
replaces are no longer read; remove them with the lake's own housekeeping.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeflow.sinks import paths
from swipeflow.sinks.lakes import SinkGuardError, trigger_options

EPOCH = "epoch"
FOLDED = "folded-"


@contextmanager
def state_partitions_of(spark: SparkSession, n: int | None):
    """Streams started inside keep their state in ``n`` partitions; None leaves the session's setting."""
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_result_log(df: DataFrame, path: str, checkpoint: str, keys: list[str], trigger: str | None = None,
                     state_partitions: int | None = None, fold_every: int = 100) -> StreamingQuery:
    """Run a streaming aggregation into a result log at ``path``, keyed by ``keys``.

    ``state_partitions`` fixes the number of state-store partitions when the
    query first starts (the checkpoint keeps it for every restart): size it
    to the expected number of keys, not to the batch size.  ``fold_every`` is
    the number of batches after which the log is folded.
    """
    spark = df.sparkSession
    if paths.list_dirs(spark, path) and not paths.exists(spark, f"{checkpoint.rstrip('/')}/commits"):
        raise SinkGuardError(f"result log {path} has batches but checkpoint {checkpoint} is new")
    base = path.rstrip("/")

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/{EPOCH}={epoch_id}")
        if (epoch_id + 1) % fold_every == 0:
            current = read_result_log(spark, base, keys, before=epoch_id)
            current.write.mode("overwrite").parquet(f"{base}/{FOLDED}{epoch_id}")

    with state_partitions_of(spark, state_partitions):
        return (
            df.writeStream.outputMode("update")
            .foreachBatch(write_epoch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger))
            .start()
        )


def _log_rows(spark: SparkSession, path: str, before: int | None) -> DataFrame:
    """Rows of the last fold and of the batches after it, each with its batch number."""
    base, names = path.rstrip("/"), paths.list_dirs(spark, path)
    folds = [int(name.removeprefix(FOLDED)) for name in names if name.startswith(FOLDED)]
    # A fold numbered like the batch that is being folded comes from an earlier try.
    folds = [n for n in folds if (before is None or n < before) and paths.exists(spark, f"{base}/{FOLDED}{n}/_SUCCESS")]
    last = max(folds, default=-1)
    batches = [name for name in names if name.startswith(f"{EPOCH}=") and int(name.removeprefix(f"{EPOCH}=")) > last]
    parts = []
    if batches:
        parts.append(spark.read.option("basePath", base).parquet(*[f"{base}/{name}" for name in batches]))
    if folds or not batches:
        parts.append(spark.read.parquet(f"{base}/{FOLDED}{last}").withColumn(EPOCH, F.lit(last)))
    return reduce(DataFrame.unionByName, parts)


def read_result_log(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The current result: for every key, its row from the newest batch.

    With ``before``, folds of that batch and later ones are left aside.
    """
    log = _log_rows(spark, path, before)
    values = [c for c in log.columns if c not in keys and c != EPOCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v"))
    order = [c for c in log.columns if c != EPOCH]
    return latest.select(*keys, "_v.*").select(*order)
