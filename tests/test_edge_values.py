"""Values that are easy to lose: line breaks, nulls, huge amounts, stray months. All rows are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from swipeflow.functions.fields import converted_amount, plain_amount, sum_dollars
from swipeflow.operators.card_analytics import merchant_monthly_change
from swipeflow.plans import loads, streams
from swipeflow.schemas import REPORT_COLUMNS
from swipeflow.sinks.lakes import SinkGuardError, write_csv
from swipeflow.sources.files import read_headerless
from swipeflow.streaming import alerts

PAYLOADS = [None, "", '{"a":\n"b"}', "x\ry", "plain é", "x\r\n", "plain é"]


def test_archive_keeps_nulls_and_line_breaks(spark, tmp_path):
    rows = [(None, p.encode() if p is not None else None, "card-txn", 0, i, None, 0) for i, p in enumerate(PAYLOADS)]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "txn_messages.parquet"))
    lines = [row["line"] for row in streams.raw_archive(spark, str(tmp_path)).collect()]
    assert sorted(lines, key=str) == sorted(PAYLOADS, key=str)


@pytest.mark.parametrize("value", ["a\rb", "a\nb", "a\r\nb"])
def test_line_breaks_in_the_first_row_of_a_file(spark, tmp_path, value):
    path = str(tmp_path / "feed")
    rows = spark.createDataFrame([(value, "1"), ("c", "2")], "a string, b string").coalesce(1)
    write_csv(rows, path, header=False)
    assert sorted(tuple(r) for r in read_headerless(spark, path, "a string, b string").collect()) == [(value, "1"), ("c", "2")]


def test_only_plain_numbers_are_amounts(spark):
    texts = ["$5.00d", "$5f", "$NaN", "$Infinity", "$5.00"]
    rows = spark.createDataFrame([(t, t[1:]) for t in texts], "a string, b string")
    got = [tuple(r) for r in rows.select(converted_amount("a"), plain_amount("b")).collect()]
    assert got == [(None, None)] * 4 + [(120000.0, 5.0)]


def test_huge_amounts_add_up(spark):
    rows = spark.createDataFrame([("$9e27",), ("$9e27",), ("$0.10",), ("$0.20",)], "Amount string")
    assert rows.select(sum_dollars()).first()[0] == pytest.approx(1.8e28)
    assert rows.where(F.length("Amount") == 5).where("Amount != '$9e27'").select(sum_dollars()).first()[0] == 0.3


def test_only_calendar_months_have_predecessors(spark):
    periods = [("2002", "12"), ("2003", "0"), ("2003", "1"), ("2003", "13"), ("999999999", "12"), ("2147483647", "12")]
    rows = spark.createDataFrame([("m", y, m) for y, m in periods], "Merchant_Name string, Year string, Month string")
    got = {(r["year"], r["month"]): r["prev_txns"] for r in merchant_monthly_change(rows).collect()}
    assert got == {(int(y), int(m)): int((y, m) == ("2003", "1")) for y, m in periods}


def test_report_compaction_never_doubles_or_loses_lines(spark, tmp_path):
    line = spark.createDataFrame([tuple("x" * len(REPORT_COLUMNS))], ", ".join(f"`{c}` string" for c in REPORT_COLUMNS))
    target = str(tmp_path / "compacted")
    with pytest.raises(ValueError, match="fits no layout"):
        loads.compact_report_lake(line.withColumn("folder", F.lit("Day=1")), target)
    loads.compact_report_lake(line.withColumn("folder", F.lit("")), target)
    with pytest.raises(SinkGuardError):
        loads.compact_report_lake(line.withColumn("folder", F.lit("")), target)


def test_alert_table_without_alerts_is_empty(spark, scratch):
    assert alerts.read_alerts(spark, f"{scratch}/none").count() == 0
    alerts.merge_alerts(spark.createDataFrame([], alerts.ALERT_SCHEMA), f"{scratch}/empty")
    assert alerts.read_alerts(spark, f"{scratch}/empty").count() == 0
