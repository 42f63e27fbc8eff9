"""The whole chain, the move to a new checkpoint, and merchants that share customers."""

import os

import pytest
from pyspark.sql import functions as F

from swipeflow.operators.baskets import merchants_used_together
from swipeflow.plans import streams
from swipeflow.schemas import TOPIC_JSON
from swipeflow.sinks.lakes import SinkGuardError
from swipeflow.sources.topics import TopicSource
from swipeflow.streaming import cutover
from tests.oracle import rows_of_spark


def test_second_run_goes_on_or_stops_if_its_start_is_gone(spark, small, scratch):
    messages = spark.read.parquet(f"{small}/txn_messages.parquet").where(F.col("topic") == TOPIC_JSON)
    offsets = {TOPIC_JSON: {str(r.partition): 5 for r in messages.select("partition").distinct().collect()}}
    messages.where("offset >= 20").write.parquet(f"{scratch}/topic")
    source = TopicSource(path=f"{scratch}/topic")
    with pytest.raises(SinkGuardError):
        cutover.start_cutover_run(spark, source, offsets, 2, f"{scratch}/lake", f"{scratch}/checkpoint", "availableNow", stop_if_lost=True)
    for _ in range(2):
        streams.drain(cutover.start_cutover_run(spark, source, offsets, 2, f"{scratch}/lake", f"{scratch}/checkpoint", "availableNow"))
    found = spark.read.parquet(f"{scratch}/lake/run=2")
    assert found.agg(F.min("offset")).first()[0] >= 20
    assert found.count() == found.select("partition", "offset").distinct().count() > 0


def test_pairs_of_merchants_on_small_trips(spark):
    # Card uses made up for the test; the last user is unknown.
    uses = [("1", "a"), ("1", "b"), ("1", "a"), ("2", "b"), ("2", "a"), ("3", "c"), (None, "a"), (None, "b"), ("4", None)]
    rows = spark.createDataFrame([(u, "0", "2003", " 1", "2", m) for u, m in uses],
                                 "User string, Card string, Year string, Month string, Day string, Merchant_Name string")
    assert rows_of_spark(merchants_used_together(rows, min_shared=3)) == [
        (("v", "a"), ("v", "b"), ("v", 3), ("v", 3), ("v", 3), ("f", 4 / 3))]


def test_pairs_of_long_trips_are_counted_where_they_are_spelled_out(spark):
    # Card uses made up for the test: ten cards that visit the same 40 merchants, and a merchant that only nine visit.
    uses = [(str(u), f"m{m:02d}") for u in range(10) for m in range(40)] + [(str(u), "z") for u in range(9)]
    rows = spark.createDataFrame([(u, "0", "2003", "1", "2", m) for u, m in uses],
                                 "User string, Card string, Year string, Month string, Day string, Merchant_Name string")
    found = merchants_used_together(rows)
    names = [f"m{m:02d}" for m in range(40)]
    assert sorted(tuple(r) for r in found.collect()) == [(a, b, 10, 10, 10, 1.0) for a in names for b in names if a < b]
    above_pairs = found._jdf.queryExecution().executedPlan().toString().split("Generate explode")[0]
    assert "Exchange hashpartitioning" not in above_pairs
