import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from swipeflow.operators.sessions import card_sessions
from swipeflow.plans import streams
from swipeflow.schemas import TOPIC_JSON
from swipeflow.sources.topics import TopicSource
from swipeflow.streaming import alerts, merchant_risk
from tests.oracle import assert_same, rows_of_spark, same_rows

SQL_CASES = [
    ("clean_transactions_stream", streams.CLEAN_TRANSACTIONS_STREAM_SQL),
    ("clean_transactions_keep_unknown", streams.CLEAN_TRANSACTIONS_KEEP_UNKNOWN_SQL),
    ("clean_transactions_partitioned", streams.CLEAN_TRANSACTIONS_PARTITIONED_SQL),
    ("fraud_feed", streams.FRAUD_FEED_SQL),
    ("merchant_feed", streams.MERCHANT_FEED_SQL),
    ("merchant_feed_by_year", streams.MERCHANT_FEED_BY_YEAR_SQL),
    ("raw_archive", streams.RAW_ARCHIVE_SQL),
    ("fraud_alerts_upsert", streams.FRAUD_ALERTS_UPSERT_SQL),
    ("stream_merchant_risk_alerts", streams.STREAM_MERCHANT_RISK_ALERTS_SQL),
    ("stream_topic_window_counts", streams.STREAM_TOPIC_WINDOW_COUNTS_SQL),
    ("stream_fraud_share_hourly", streams.STREAM_FRAUD_SHARE_HOURLY_SQL),
    ("stream_merchant_running_totals", streams.STREAM_MERCHANT_RUNNING_TOTALS_SQL),
    ("stream_monthly_report_totals", streams.STREAM_MONTHLY_REPORT_TOTALS_SQL),
    ("stream_partition_progress", streams.STREAM_PARTITION_PROGRESS_SQL),
    ("stream_dedup_replays", streams.STREAM_DEDUP_REPLAYS_SQL),
    ("stream_card_sessions", streams.STREAM_CARD_SESSIONS_SQL),
    ("publish_clean_roundtrip", streams.PUBLISH_CLEAN_ROUNDTRIP_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(path):
        pytest.skip(f"{request.param} tables not present")
    return path


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[n for n, _ in SQL_CASES])
def test_stream_query_matches_sql(spark, folder, name, sql):
    assert_same(getattr(streams, name)(spark, folder), folder, sql)


def test_partitioned_lake_holds_the_flat_lake_rows(spark, small):
    flat = streams.clean_transactions_stream(spark, small).withColumn(
        "Year", F.when(F.col("Year") != "", F.col("Year"))).withColumn(
        "Month", F.when(F.col("Month") != "", F.col("Month")))
    parted = streams.clean_transactions_partitioned(spark, small)
    assert same_rows(rows_of_spark(flat), rows_of_spark(parted))


def test_distinct_payload_estimates_within_bound(spark, small):
    from tests.oracle import duck
    got = {r.window_start: (r.messages, r.distinct_estimate)
           for r in streams.approx_distinct_payloads_hourly(spark, small).collect()}
    exact = duck(small).execute(
        "SELECT time_bucket(INTERVAL 1 HOUR, \"timestamp\"), count(*), count(DISTINCT value) "
        "FROM txn_messages WHERE topic = 'card-txn' AND value IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for w, n, d in exact:
        msgs, est = got[w.replace(tzinfo=None)]
        assert msgs == n and abs(est - d) <= 0.06 * d


def _source(path):
    return TopicSource(topics=(TOPIC_JSON,), path=f"{path}/*")


def test_alert_merge_is_idempotent(spark, small, scratch):
    m = spark.read.parquet(f"{small}/txn_messages.parquet")
    table = f"{scratch}/alerts"
    a = alerts.fraud_alerts(m)
    alerts.merge_alerts(a, table)
    once = rows_of_spark(alerts.read_alerts(spark, table))
    alerts.merge_alerts(a, table)
    alerts.merge_alerts(a.where(F.col("partition") < 2), table)
    assert rows_of_spark(alerts.read_alerts(spark, table)) == once


def test_sessions_match_brute_force(spark):
    # Card uses made up for the test.
    base = dt.datetime(2002, 9, 1, 23, 0)
    minutes = [0, 20, 45, 80, 81, 81, 200, 230, 262, 2000]  # spans midnight and several slices
    rows = [("1", "0", base + dt.timedelta(minutes=m)) for m in minutes]
    rows += [("1", "1", base), ("2", "0", base + dt.timedelta(minutes=31)), ("2", "0", base)]
    df = spark.createDataFrame(rows, "user string, card string, event_time timestamp_ntz")
    got = sorted((r.user, r.card, r.session_start, r.session_end, r.uses)
                 for r in card_sessions(df, slice_hours=1).collect())
    want = []
    for key in sorted({(u, c) for u, c, _ in rows}):
        times = sorted(t for u, c, t in rows if (u, c) == key)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > dt.timedelta(minutes=30):
                want.append((*key, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((*key, start, prev, n))
    assert got == sorted(want)


def _brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    out = []
    for key in sorted({(u, c) for u, c, _ in rows}):
        times = sorted(t for u, c, t in rows if (u, c) == key)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((*key, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((*key, start, prev, n))
    return sorted(out)


@pytest.mark.parametrize("slice_hours", [1, 3, 24])
def test_sessions_match_brute_force_on_random_uses(spark, slice_hours):
    # Random card uses made up for the test, with gaps on both sides of 30 minutes.
    import random
    rnd = random.Random(slice_hours)
    base = dt.datetime(2002, 12, 31, 20, 0)
    rows = []
    for card in range(6):
        t = base
        for _ in range(rnd.randint(1, 120)):
            t = t + dt.timedelta(minutes=rnd.choice([0, 1, 5, 29, 30, 31, 45, 90, 600]))
            rows.append(("u" + str(card % 3), str(card), t))
    df = spark.createDataFrame(rows, "user string, card string, event_time timestamp_ntz")
    got = sorted((r.user, r.card, r.session_start, r.session_end, r.uses)
                 for r in card_sessions(df, slice_hours=slice_hours).collect())
    assert got == _brute_sessions(rows)


def test_risk_alerts_are_written_once_across_a_restart(spark, small, scratch):
    messages = spark.read.parquet(f"{small}/txn_messages.parquet").where(F.col("topic") == TOPIC_JSON)
    past = spark.read.parquet(f"{small}/card_txn.parquet")
    merchant_risk.risky_merchants(past, min_labelled=1, min_rate=0.0).write.parquet(f"{scratch}/risky")
    for part in range(2):
        messages.where(F.col("offset") % 2 == part).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        streams.drain(merchant_risk.start_risk_alerts(
            spark, TopicSource(path=f"{scratch}/topic"), f"{scratch}/risky", f"{scratch}/out", f"{scratch}/checkpoint", "availableNow"
        ))
    found = spark.read.parquet(f"{scratch}/out")
    expected = merchant_risk.risk_alerts(messages, spark.read.parquet(f"{scratch}/risky"))
    assert found.count() > 100
    assert rows_of_spark(found) == rows_of_spark(expected)
