"""The unified history against Python's own JSON and CSV readers, and across a restart."""

import csv
import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from swipeflow.plans.history import unified_transaction_history
from swipeflow.plans.streams import drain
from swipeflow.schemas import TXN_COLUMNS, TXN_JSON_KEYS, TXN_SPACED_KEYS
from swipeflow.sources.topics import TopicSource
from swipeflow.streaming.history import read_history, read_quarantine, start_history_stream, typed_history


def plain_fields(topic, value):
    """The 15 fields of a payload, or nothing if it can't be read."""
    text = (value or b"").decode()
    if topic == "card-txn-delimited":
        cells = next(csv.reader([text]), [])
        return dict(zip(TXN_COLUMNS, cells))
    try:
        found = json.loads(text)
    except ValueError:
        return {}
    keys = TXN_JSON_KEYS if topic == "card-txn" else TXN_SPACED_KEYS
    found = found if isinstance(found, dict) else {}
    return {name: None if found.get(key) is None else str(found[key]) for name, key in zip(TXN_COLUMNS, keys)}


def plain_history(topic, value):
    fields = {name: cell or None for name, cell in plain_fields(topic, value).items()}
    time = re.fullmatch(r"([01]?\d|2[0-3]):([0-5]\d)", fields.get("Time") or "")
    amount = re.sub(r"[\s$,]", "", fields.get("Amount") or "")
    negative = re.fullmatch(r"-(\d+(?:\.\d+)?)|\((\d+(?:\.\d+)?)\)", amount)
    try:
        day = dt.datetime(*(int(fields.get(part) or "") for part in ("Year", "Month", "Day")))
    except ValueError:
        return None
    if not time or not (negative or re.fullmatch(r"\d+(\.\d+)?", amount)):
        return None
    value = -float(negative[1] or negative[2]) if negative else float(amount)
    flag = {"yes": True, "no": False}.get((fields.get("Is_Fraud") or "").strip().lower())
    at = day + dt.timedelta(hours=int(time[1]), minutes=int(time[2]))
    return (fields["User"], fields["Card"], at, value, fields["Merchant_Name"], fields["Merchant_City"], fields["MCC"], flag)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_history_matches_a_plain_reading(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.exists(folder):
        pytest.skip(f"{tables} tables not present")
    messages = spark.read.parquet(f"{folder}/txn_messages.parquet").collect()
    expected = {}
    for m in messages:
        read = plain_history(m["topic"], m["value"])
        if read:
            expected[m["topic"], m["partition"], m["offset"]] = read
    found = {tuple(row)[:3]: tuple(row)[3:] for row in unified_transaction_history(spark, folder).collect()}
    assert len(expected) > len(messages) / 2
    assert found == expected


def test_amounts_read_alike_in_every_topic(spark):
    # Payloads made up for the test.
    cells = ["7", "0", " 2002", "09", "1", "06:21", "($1,200.00)", "", "m", "Roma, Nord", "", "", "5411", "", " Yes"]
    rows = [
        ("card-txn", json.dumps(dict(zip(TXN_JSON_KEYS, cells)))),
        ("card-txn-spaced", json.dumps(dict(zip(TXN_SPACED_KEYS, cells)))),
        ("card-txn-delimited", ",".join(f'"{cell}"' for cell in cells)),
    ]
    messages = spark.createDataFrame([(t, 0, 0, v.encode()) for t, v in rows], "topic string, partition int, offset long, value binary")
    read = {tuple(row)[3:] for row in typed_history(messages).collect()}
    assert read == {("7", "0", dt.datetime(2002, 9, 1, 6, 21), -1200.0, "m", "Roma, Nord", "5411", True, None, "history")}


def test_each_message_is_written_once_across_a_restart(spark, small, scratch):
    messages = spark.read.parquet(f"{small}/txn_messages.parquet")
    topic, out, checkpoint = f"{scratch}/topic", f"{scratch}/out", f"{scratch}/checkpoint"
    for part in range(2):
        messages.where(F.col("offset") % 2 == part).coalesce(1).write.mode("append").parquet(topic)
        drain(start_history_stream(spark, TopicSource(path=topic), out, checkpoint, trigger="availableNow"))
    history, quarantine = read_history(spark, out), read_quarantine(spark, out)
    both = history.select("topic", "partition", "offset").union(quarantine.select("topic", "partition", "offset"))
    assert quarantine.count() > 0
    assert both.count() == both.distinct().count() == messages.count()
