"""Replacing a time range's rows in a report lake, also after a stop. The payloads are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from swipeflow.plans import reprocess
from swipeflow.sinks import versioned
from swipeflow.sources.topics import TopicSource, read_messages

UTC = dt.timezone.utc
NOON = dt.datetime(2026, 3, 4, 12, tzinfo=UTC)
KEYS = {"Day": "1", "Month": "9", "Year": "2002", "Time": "6:21", "Merchant_City": "Roma", "Merchant_State": "Italy"}


@pytest.fixture()
def topic(spark, scratch):
    """Messages every two hours over four days, each third one flagged as fraud, in falling order of offset."""
    rows = [
        ("t", n % 2, 100 - n, dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(hours=2 * n),
         json.dumps({**KEYS, "Amount": f"${n}.00", "Is_Fraud?": "No" if n % 3 else "Yes"}).encode())
        for n in range(48)
    ]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    messages.withColumn("key", F.lit(None).cast("binary")).withColumn("timestampType", F.lit(0)).write.parquet(f"{scratch}/topic")
    return TopicSource(path=f"{scratch}/topic")


@pytest.fixture()
def lake(spark, scratch, topic):
    rows = reprocess.located_report_rows(read_messages(spark, topic), False, rate=1)
    versioned.replace_days(rows, f"{scratch}/lake", "timestamp", [dt.date(2026, 3, day) for day in range(2, 6)])
    return f"{scratch}/lake"


def amounts(spark, lake):
    return {100 - r["offset"]: (r["Amount"], r["reprocessed"]) for r in reprocess.repaired_rows(spark, lake).collect()}


def expected(start, end):
    """Amounts in the order of messages; those of the range (numbers of messages) are converted."""
    return {n: (n * 24000.0 if start <= n < end else float(n), start <= n < end) for n in range(48) if n % 3}


def test_only_the_range_changes(spark, topic, lake):
    reprocess.reprocess_range(spark, topic, lake, NOON, NOON + dt.timedelta(hours=14))
    assert amounts(spark, lake) == expected(30, 37)
    # Again, and over a range that overlaps the first.
    reprocess.reprocess_range(spark, topic, lake, NOON, NOON + dt.timedelta(hours=14))
    reprocess.reprocess_range(spark, topic, lake, NOON - dt.timedelta(hours=4), NOON + dt.timedelta(hours=2))
    assert amounts(spark, lake) == expected(28, 37)
    current = versioned.day_versions(spark, lake)
    assert {day.day: run for day, run in current.items()} == {2: 1, 3: 1, 4: 4, 5: 3}


def test_a_stop_before_the_end_changes_nothing(spark, topic, lake, monkeypatch):
    before = amounts(spark, lake)
    with monkeypatch.context() as stopped:
        # The rows are written, but the list of days never is.
        stopped.setattr(spark, "createDataFrame", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            reprocess.reprocess_range(spark, topic, lake, NOON, NOON + dt.timedelta(days=1))
    assert amounts(spark, lake) == before
    reprocess.reprocess_range(spark, topic, lake, NOON, NOON + dt.timedelta(days=1))
    assert amounts(spark, lake) == expected(30, 42)


def test_a_day_can_become_empty_and_strays_raise(spark, lake):
    rows = versioned.read_days(spark, lake, reprocess.LAKE_SCHEMA)
    versioned.replace_days(rows.limit(0), lake, "timestamp", [dt.date(2026, 3, 3)])
    assert set(amounts(spark, lake)) == {n for n in range(48) if n % 3 and not 12 <= n < 24}
    with pytest.raises(Exception, match="outside the days"):
        versioned.replace_days(rows, lake, "timestamp", [dt.date(2026, 3, 3)])


def test_kafka_reading_starts_at_the_range(monkeypatch):
    from swipeflow.sources import topics

    asked = []
    monkeypatch.setattr(topics, "read_messages", lambda spark, source: asked.append(source.kafka_reader_options()))
    topics.read_messages_since(None, TopicSource(topics=("t",), brokers="b:9092"), NOON)
    assert asked[0]["startingTimestamp"] == "1772625600000"
