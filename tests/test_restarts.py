"""Every stream, stopped and started again on its checkpoint, ends with the rows of one undisturbed run."""

import pytest
from pyspark.sql import functions as F

from swipeflow.plans import streams
from swipeflow.sinks.results import read_result_log, start_result_log
from swipeflow.sources.topics import TopicSource, stream_messages
from swipeflow.streaming import monitors, replays
from tests.oracle import rows_of_spark, same_rows

MONITORS = [
    (monitors.topic_window_counts, ["topic", "window_start"]),
    (monitors.fraud_share_hourly, ["window_start"]),
    (monitors.monthly_report_totals, ["year", "month"]),
    (monitors.partition_progress, ["topic", "partition"]),
    (monitors.distinct_payloads_hourly, ["window_start"]),
]


@pytest.fixture()
def arrivals(spark, small, scratch):
    """The messages in three deliveries; each step adds one to the topic folder."""
    messages = spark.read.parquet(f"{small}/txn_messages.parquet")

    def deliver():
        for part in range(3):
            messages.where(F.col("offset") % 3 == part).coalesce(1).write.mode("append").parquet(f"{scratch}/txn_messages.parquet")
            yield TopicSource(path=f"{scratch}/txn_messages.parquet")
    return deliver


@pytest.mark.parametrize("build,keys", MONITORS, ids=[m.__name__ for m, _ in MONITORS])
def test_monitor_goes_on_after_a_stop(spark, small, scratch, arrivals, build, keys):
    for source in arrivals():
        streams.drain(start_result_log(build(stream_messages(spark, source)), f"{scratch}/log", f"{scratch}/checkpoint",
                                       keys, trigger="availableNow", fold_every=2))
    want = build(spark.read.parquet(f"{small}/txn_messages.parquet"))
    assert same_rows(rows_of_spark(read_result_log(spark, f"{scratch}/log", keys)), rows_of_spark(want))


def test_replays_add_no_rows_after_a_stop(spark, small, scratch, arrivals):
    written = []
    for source in [*arrivals(), None]:
        if source is None:
            # Everything is sent again, later.
            spark.read.parquet(f"{small}/txn_messages.parquet").withColumn(
                "timestamp", F.col("timestamp") + F.expr("INTERVAL 90 DAYS")
            ).coalesce(1).write.mode("append").parquet(f"{scratch}/txn_messages.parquet")
            source = TopicSource(path=f"{scratch}/txn_messages.parquet")
        for query in replays.start_replay_removal(spark, source, f"{scratch}/out", f"{scratch}/checkpoint", "availableNow"):
            streams.drain(query)
        written.append([spark.read.parquet(f"{scratch}/out/{part}").count() for part in ("payloads", "sends")])
    assert written[-1] == written[-2]
    got = replays.read_first_payloads(spark, f"{scratch}/out")
    assert written[-1][0] == got.count()
    assert rows_of_spark(got) == rows_of_spark(streams.stream_dedup_replays(spark, small))


@pytest.mark.parametrize("name", ["raw_archive", "delimited_feed", "fraud_feed", "merchant_feed_by_year", "fraud_alerts_upsert", "stream_card_sessions"])
def test_feed_goes_on_after_a_stop(spark, small, scratch, arrivals, monkeypatch, name):
    want = rows_of_spark(getattr(streams, name)(spark, small))
    monkeypatch.setattr(streams, "fresh_dir", lambda spark, label: f"{scratch}/work")
    for _ in arrivals():
        got = getattr(streams, name)(spark, scratch)
    assert rows_of_spark(got) == want
