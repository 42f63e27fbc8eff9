"""Correctness when one card, merchant or payload holds a third of all rows.

The skewed tables are built here from the small tables: one card's rows, and
one payload, are repeated until they make up about a third of the input.
"""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from swipeflow.plans import streams
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def skewed(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    txn = spark.read.parquet(f"{small}/card_txn.parquet")
    hot = txn.where((F.col("User") == txn.first()["User"]) & (F.col("Card") == txn.first()["Card"]))
    copies = max(1, txn.count() // (2 * max(hot.count(), 1)))
    extra = hot.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_copy")
    txn.unionByName(extra).coalesce(1).write.parquet(f"{folder}/card_txn.parquet")
    msgs = spark.read.parquet(f"{small}/txn_messages.parquet")
    one = msgs.where((F.col("topic") == "card-txn") & F.col("value").isNotNull()).limit(1).collect()[0]
    n = msgs.count() // 2
    hot_msgs = spark.range(n).select(
        F.lit(None).cast("binary").alias("key"), F.lit(one["value"]).alias("value"),
        F.lit("card-txn").alias("topic"), F.lit(99).alias("partition"), F.col("id").alias("offset"),
        (F.lit(one["timestamp"]).cast("timestamp") + F.make_interval(secs=F.col("id"))).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    msgs.unionByName(hot_msgs).coalesce(1).write.parquet(f"{folder}/txn_messages.parquet")
    yield folder
    shutil.rmtree(folder, ignore_errors=True)


def test_skewed_streams_give_exact_results(spark, skewed):
    assert_same(streams.stream_dedup_replays(spark, skewed), skewed, streams.STREAM_DEDUP_REPLAYS_SQL)
    assert_same(streams.stream_card_sessions(spark, skewed), skewed, streams.STREAM_CARD_SESSIONS_SQL)
    assert os.path.exists(skewed)
