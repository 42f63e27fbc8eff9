"""Streaming queries, each run to completion over a topic stand-in.

Every query starts its streaming job with the ``availableNow`` trigger over
the messages table of a folder (read as a file stream, one batch per file
set), writes into a fresh folder under the session's checkpoint folder, waits
for the job to drain the topic, and returns what the sink holds, read back.
The same ``start_*`` functions run continuously against Kafka in production.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeflow.operators.compare import require_same_rows
from swipeflow.operators.sessions import card_sessions
from swipeflow.operators.transactions import clean_transactions
from swipeflow.schemas import REPORT_COLUMNS, TOPIC_DELIMITED, TOPIC_JSON, TXN_COLUMNS, text_struct
from swipeflow.session import fresh_dir, table_path
from swipeflow.sinks.lakes import start_parquet_stream
from swipeflow.sinks.results import read_result_log, start_result_log
from swipeflow.sinks.topics import json_messages, publish_to_files
from swipeflow.sources.files import LAKE_CSV_OPTIONS, NULL_MARKER, read_headerless, read_lake, read_table
from swipeflow.sources.topics import TopicSource, read_messages, stream_messages, table_topic
from swipeflow.streaming import alerts, cutover, feeds, merchant_risk, monitors, replays

_FEED_DDL = ", ".join(
    f"`{c}` {'DOUBLE' if c == 'Amount' else 'STRING'}" for c in TXN_COLUMNS[:-1]
)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def _report_rows(spark: SparkSession, lake: str, partitioned: bool = False) -> DataFrame:
    df = read_lake(spark, lake, keep_empty=True,
                   partition_columns=("Year", "Month") if partitioned else ())
    return df.withColumn("Amount", F.col("Amount").cast("float"))


def _clean(spark: SparkSession, folder: str, keep_unknown: bool, partitioned: bool) -> DataFrame:
    work = fresh_dir(spark, "clean-stream")
    src = table_topic(folder, topics=(TOPIC_JSON,), fail_on_data_loss=False)
    drain(feeds.start_clean_stream(spark, src, f"{work}/lake", f"{work}/checkpoint",
                                   keep_unknown=keep_unknown, partitioned=partitioned,
                                   trigger="availableNow"))
    return _report_rows(spark, f"{work}/lake", partitioned)


def clean_transactions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The report lake filled by the cleaning stream, flat."""
    return _clean(spark, folder, keep_unknown=False, partitioned=False)


def clean_transactions_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The report lake filled by the cleaning stream under Year=/Month= folders."""
    return _clean(spark, folder, keep_unknown=False, partitioned=True)


def clean_transactions_keep_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning stream keeping rows whose fraud flag is missing too."""
    return _clean(spark, folder, keep_unknown=True, partitioned=False)


def stream_cutover(spark: SparkSession, folder: str,
                   moment: dt.datetime = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Clean report rows written by two runs, the second on a new checkpoint from the offsets of ``moment`` on."""
    work = fresh_dir(spark, "cutover")
    source = table_topic(folder, topics=(TOPIC_JSON,))
    offsets = cutover.offsets_at(read_messages(spark, source), moment)
    for run in (1, 2):
        drain(cutover.start_cutover_run(spark, source, offsets, run, f"{work}/lake", f"{work}/checkpoint-{run}", "availableNow"))
    return cutover.read_cutover_lake(spark, f"{work}/lake").select("partition", "offset", *REPORT_COLUMNS, "run")


def delimited_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The 14-column headerless feed built from the delimited topic."""
    work = fresh_dir(spark, "delimited-feed")
    src = table_topic(folder, topics=(TOPIC_DELIMITED,))
    drain(feeds.start_delimited_feed(spark, src, f"{work}/feed", f"{work}/checkpoint",
                                     trigger="availableNow"))
    return read_headerless(spark, f"{work}/feed", _FEED_DDL)


def fraud_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud-only headerless feed built from the JSON topic."""
    work = fresh_dir(spark, "fraud-feed")
    src = table_topic(folder, topics=(TOPIC_JSON,), starting_offsets="latest")
    drain(feeds.start_fraud_feed(spark, src, f"{work}/feed", f"{work}/checkpoint", trigger="availableNow"))
    return read_headerless(spark, f"{work}/feed", text_struct(TXN_COLUMNS))


def raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON-topic payload, archived as one text line; null for null payloads."""
    work = fresh_dir(spark, "raw-archive")
    src = table_topic(folder, topics=(TOPIC_JSON,))
    drain(feeds.start_raw_archive(spark, src, f"{work}/archive", f"{work}/checkpoint",
                                  trigger="availableNow"))
    return feeds.read_archive(spark, f"{work}/archive")


def merchant_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The six-column merchant feed built from the spaced-key topic."""
    work = fresh_dir(spark, "merchant-feed")
    src = table_topic(folder, topics=("card-txn-spaced",))
    drain(feeds.start_merchant_feed(spark, src, f"{work}/feed", f"{work}/checkpoint",
                                    trigger="availableNow"))
    return (
        spark.read.schema(text_struct(["Year", "Month", "Amount", "Merchant_Name", "Merchant_City", "Errors"]))
        .options(**LAKE_CSV_OPTIONS).option("header", True)
        .option("nullValue", NULL_MARKER).option("emptyValue", "").csv(f"{work}/feed")
    )


def stream_merchant_risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """An alert for every arriving transaction at a merchant with a high past fraud rate."""
    work = fresh_dir(spark, "merchant-risk")
    past = read_table(spark, table_path(folder, "card_txn"), ["Merchant_Name", "Is_Fraud"])
    merchant_risk.risky_merchants(past).write.parquet(f"{work}/risky")
    src = table_topic(folder, topics=(TOPIC_JSON,))
    drain(merchant_risk.start_risk_alerts(spark, src, f"{work}/risky", f"{work}/alerts", f"{work}/checkpoint",
                                          trigger="availableNow"))
    return spark.read.parquet(f"{work}/alerts")


def merchant_feed_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The merchant feed in headerless files, one folder per year."""
    work = fresh_dir(spark, "merchant-feed-by-year")
    src = table_topic(folder, topics=("card-txn-spaced",))
    drain(feeds.start_merchant_feed(spark, src, f"{work}/feed", f"{work}/checkpoint",
                                    trigger="availableNow", by_year=True))
    columns = ["Month", "Amount", "Merchant_Name", "Merchant_City", "Errors", "Year"]
    return read_headerless(spark, f"{work}/feed", text_struct(columns)).select("Year", *columns[:-1])


def publish_clean_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the source table as JSON messages, then clean them as the stream does.

    Raises if the lake doesn't hold exactly the rows that cleaning the table gives.
    """
    work = fresh_dir(spark, "roundtrip")
    rows = read_table(spark, table_path(folder, "card_txn"))
    # Only a table in fewer parts than there are cores is worth spreading.
    cores = spark.sparkContext.defaultParallelism
    publish_to_files(json_messages(rows, TOPIC_JSON), f"{work}/topic/run-0",
                     partitions=cores if rows.rdd.getNumPartitions() < cores else None)
    src = TopicSource(topics=(TOPIC_JSON,), path=f"{work}/topic/run-0")
    drain(feeds.start_clean_stream(spark, src, f"{work}/lake", f"{work}/checkpoint", trigger="availableNow"))
    lake = _report_rows(spark, f"{work}/lake")
    require_same_rows(lake, clean_transactions(rows.fillna("")), "the lake")
    return lake


def fraud_alerts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud alert table after merging every fraud-flagged JSON message."""
    work = fresh_dir(spark, "fraud-alerts")
    src = table_topic(folder, topics=(TOPIC_JSON,))
    drain(alerts.start_alert_merge(spark, src, f"{work}/alerts", f"{work}/checkpoint", trigger="availableNow"))
    return alerts.read_alerts(spark, f"{work}/alerts")


def _monitor(spark: SparkSession, folder: str, build, keys: list[str], label: str,
             topics: tuple[str, ...] = ()) -> DataFrame:
    work = fresh_dir(spark, label)
    stream = stream_messages(spark, table_topic(folder, topics=topics))
    drain(start_result_log(build(stream), f"{work}/result", f"{work}/checkpoint", keys, trigger="availableNow",
                           state_partitions=spark.sparkContext.defaultParallelism))
    return read_result_log(spark, f"{work}/result", keys)


def stream_topic_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and payload bytes per topic in 10-minute windows of broker time."""
    return _monitor(spark, folder, monitors.topic_window_counts, ["topic", "window_start"], "topic-windows")


def stream_fraud_share_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of fraud, legitimate and unreadable card-txn messages."""
    return _monitor(spark, folder, monitors.fraud_share_hourly, ["window_start"], "fraud-share",
                    (TOPIC_JSON,))


def stream_merchant_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running legitimate message counts and converted totals per merchant."""
    return _monitor(spark, folder, monitors.merchant_running_totals, ["merchant_name"], "merchant-totals",
                    (TOPIC_JSON,))


def stream_monthly_report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Live monthly totals of the cleaned report rows, per decoded year and month."""
    return _monitor(spark, folder, monitors.monthly_report_totals, ["year", "month"], "monthly-totals",
                    (TOPIC_JSON,))


def stream_partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Messages read, offset range and newest broker time per topic partition."""
    return _monitor(spark, folder, monitors.partition_progress, ["topic", "partition"], "partition-progress")


def approx_distinct_payloads_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and estimated distinct payloads per broker hour (within 6%)."""
    return _monitor(spark, folder, monitors.distinct_payloads_hourly, ["window_start"], "distinct-payloads",
                    (TOPIC_JSON,))


def stream_dedup_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct card-txn payload once, with its earliest message."""
    work = fresh_dir(spark, "dedup")
    for query in replays.start_replay_removal(spark, table_topic(folder, topics=(TOPIC_JSON,)), f"{work}/out",
                                              f"{work}/checkpoint", trigger="availableNow",
                                              state_partitions=spark.sparkContext.defaultParallelism):
        drain(query)
    return replays.read_first_payloads(spark, f"{work}/out")


def stream_card_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Card sessions over every card use that reached the JSON topic.

    The stream appends each readable (user, card, event time) exactly once to
    an event lake; sessions are derived from the lake, so a use arriving late
    still joins (or merges) the session it belongs to.
    """
    work = fresh_dir(spark, "card-sessions")
    stream = monitors.card_events(stream_messages(spark, table_topic(folder, topics=(TOPIC_JSON,))))
    drain(start_parquet_stream(stream, f"{work}/events", f"{work}/checkpoint", trigger="availableNow"))
    return card_sessions(spark.read.parquet(f"{work}/events"))


# --- The same results in SQL over a txn_messages view ----------------------

_DECODED_JSON = """
  SELECT *, decode(value) AS payload,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM txn_messages WHERE topic = 'card-txn'
"""


def _field(key: str) -> str:
    return f"json_extract_string(j, '$.\"{key}\"')"


STREAM_TOPIC_WINDOW_COUNTS_SQL = """
SELECT topic, time_bucket(INTERVAL 10 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 10 MINUTE, "timestamp") + INTERVAL 10 MINUTE AS window_end,
       count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS payload_bytes
FROM txn_messages GROUP BY 1, 2, 3
"""

STREAM_PARTITION_PROGRESS_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("timestamp") AS last_time
FROM txn_messages GROUP BY 1, 2
"""

STREAM_DEDUP_REPLAYS_SQL = """
SELECT arg_min(struct_pack(p := "partition", o := "offset", t := "timestamp"),
               struct_pack(t := "timestamp", p := "partition", o := "offset")).p AS "partition",
       arg_min(struct_pack(p := "partition", o := "offset", t := "timestamp"),
               struct_pack(t := "timestamp", p := "partition", o := "offset")).o AS "offset",
       min("timestamp") AS "timestamp", decode(value) AS payload
FROM txn_messages WHERE topic = 'card-txn' AND value IS NOT NULL AND octet_length(value) > 0
GROUP BY value
"""

RAW_ARCHIVE_SQL = """
SELECT decode(value) AS line FROM txn_messages WHERE topic = 'card-txn'
"""

_KEYS = {
    "User": "User", "Card": "Card", "Year": "Year", "Month": "Month", "Day": "Day", "Time": "Time",
    "Amount": "Amount", "Use_Chip": "Use_Chip", "Merchant_Name": "Merchant_Name",
    "Merchant_City": "Merchant_City", "Merchant_State": "Merchant_State", "Zip": "Zip", "MCC": "MCC",
    "Errors": "Errors", "Is_Fraud": "Is_Fraud?",
}

_DECODED_FIELDS = ",\n         ".join(f"{_field(k)} AS \"{c}\"" for c, k in _KEYS.items())

_DECODED = f"""
  SELECT topic, "partition", "offset", "timestamp", value,
         {_DECODED_FIELDS}
  FROM ({_DECODED_JSON})
"""

_CLEAN_SELECT = """
SELECT concat_ws('/', "Day", "Month", "Year") AS Transaction_Date, "Year", "Month",
       concat_ws(':', "Time", '00') AS "Time",
       TRY_CAST(substr("Amount", 2) AS FLOAT) * CAST(24000 AS FLOAT) AS Amount,
       "Merchant_City", "Merchant_State", "Is_Fraud"
"""

CLEAN_TRANSACTIONS_STREAM_SQL = f"""
{_CLEAN_SELECT}
FROM ({_DECODED}) WHERE "Is_Fraud" = 'No'
"""

CLEAN_TRANSACTIONS_KEEP_UNKNOWN_SQL = f"""
{_CLEAN_SELECT}
FROM ({_DECODED}) WHERE "Is_Fraud" = 'No' OR "Is_Fraud" IS NULL
"""

STREAM_CUTOVER_SQL = f"""
WITH d AS ({_DECODED}),
s AS (SELECT "partition", min("offset") AS start FROM d WHERE "timestamp" >= '2026-03-05' GROUP BY 1)
SELECT "partition", "offset", {_CLEAN_SELECT.strip().removeprefix("SELECT")},
       CASE WHEN "offset" >= start THEN 2 ELSE 1 END AS run
FROM d LEFT JOIN s USING ("partition") WHERE "Is_Fraud" = 'No'
"""

FRAUD_FEED_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in _KEYS)} FROM ({_DECODED}) WHERE "Is_Fraud" = 'Yes'
"""

FRAUD_ALERTS_UPSERT_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", "User", "Card", "Merchant_Name", "Amount"
FROM ({_DECODED}) WHERE "Is_Fraud" = 'Yes'
"""

STREAM_MERCHANT_RISK_ALERTS_SQL = f"""
WITH risky AS (
  SELECT "Merchant_Name", avg(CASE WHEN "Is_Fraud" = 'Yes' THEN 1.0 ELSE 0 END) AS fraud_rate FROM card_txn
  WHERE "Is_Fraud" IN ('Yes', 'No') AND "Merchant_Name" IS NOT NULL GROUP BY 1 HAVING count(*) >= 50 AND fraud_rate >= 0.02
)
SELECT "partition", "offset", "timestamp", "User", "Card", "Merchant_Name", "Amount", fraud_rate
FROM ({_DECODED}) JOIN risky USING ("Merchant_Name")
"""

STREAM_FRAUD_SHARE_HOURLY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE "Is_Fraud" = 'Yes') AS fraud,
       count(*) FILTER (WHERE "Is_Fraud" = 'No') AS legit,
       count(*) FILTER (WHERE coalesce({", ".join(f'"{c}"' for c in _KEYS)}) IS NULL) AS unreadable
FROM ({_DECODED}) GROUP BY 1
"""

STREAM_MERCHANT_RUNNING_TOTALS_SQL = f"""
SELECT "Merchant_Name" AS merchant_name, count(*) AS messages,
       coalesce(sum(CAST(TRY_CAST(substr("Amount", 2) AS FLOAT) * CAST(24000 AS FLOAT) AS DOUBLE)), 0)
         AS converted_total
FROM ({_DECODED}) WHERE "Is_Fraud" = 'No' GROUP BY 1
"""

STREAM_MONTHLY_REPORT_TOTALS_SQL = f"""
SELECT "Year" AS year, "Month" AS month, count(*) AS rows,
       coalesce(sum(CAST(TRY_CAST(substr("Amount", 2) AS FLOAT) * CAST(24000 AS FLOAT) AS DOUBLE)), 0)
         AS converted_total,
       count(*) FILTER (WHERE TRY_CAST(substr("Amount", 2) AS FLOAT) IS NULL) AS null_amounts
FROM ({_DECODED}) WHERE "Is_Fraud" = 'No' GROUP BY 1, 2
"""

_EVENTS = f"""
  SELECT "User" AS "user", "Card" AS card,
         CASE WHEN regexp_full_match("Time", '([01]?[0-9]|2[0-3]):[0-5][0-9]')
              THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00',
                   TRY_CAST(trim("Year") AS INTEGER), TRY_CAST(trim("Month") AS INTEGER),
                   TRY_CAST(trim("Day") AS INTEGER), CAST(split_part("Time", ':', 1) AS INTEGER),
                   CAST(split_part("Time", ':', 2) AS INTEGER)) AS TIMESTAMP) END AS et
  FROM ({_DECODED})
"""

STREAM_CARD_SESSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({_EVENTS}) WHERE "user" IS NOT NULL AND card IS NOT NULL AND et IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(et) OVER w IS NULL OR et - lag(et) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
  FROM e WINDOW w AS (PARTITION BY "user", card ORDER BY et)
), s AS (
  SELECT *, sum(nw) OVER (PARTITION BY "user", card ORDER BY et ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT "user", card, min(et) AS session_start, max(et) AS session_end, count(*) AS uses
FROM s GROUP BY "user", card, sid
"""

PUBLISH_CLEAN_ROUNDTRIP_SQL = """
WITH t AS (
  SELECT coalesce("Day", '') AS "Day", coalesce("Month", '') AS "Month", coalesce("Year", '') AS "Year",
         coalesce("Time", '') AS "Time", coalesce("Amount", '') AS "Amount",
         coalesce("Merchant_City", '') AS "Merchant_City", coalesce("Merchant_State", '') AS "Merchant_State",
         coalesce("Is_Fraud", '') AS "Is_Fraud"
  FROM card_txn
)
SELECT concat_ws('/', "Day", "Month", "Year") AS Transaction_Date, "Year", "Month",
       concat_ws(':', "Time", '00') AS "Time",
       TRY_CAST(substr("Amount", 2) AS FLOAT) * CAST(24000 AS FLOAT) AS Amount,
       "Merchant_City", "Merchant_State", "Is_Fraud"
FROM t WHERE "Is_Fraud" = 'No'
"""

CLEAN_TRANSACTIONS_PARTITIONED_SQL = f"""
SELECT Transaction_Date, nullif("Year", '') AS "Year", nullif("Month", '') AS "Month", "Time", Amount,
       "Merchant_City", "Merchant_State", "Is_Fraud"
FROM ({CLEAN_TRANSACTIONS_STREAM_SQL})
"""

MERCHANT_FEED_SQL = """
WITH m AS (
  SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM txn_messages WHERE topic = 'card-txn-spaced'
)
SELECT json_extract_string(j, '$."Year"') AS "Year", json_extract_string(j, '$."Month"') AS "Month",
       json_extract_string(j, '$."Amount"') AS "Amount",
       json_extract_string(j, '$."Merchant Name"') AS "Merchant_Name",
       json_extract_string(j, '$."Merchant City"') AS "Merchant_City",
       json_extract_string(j, '$."Errors?"') AS "Errors"
FROM m
"""

MERCHANT_FEED_BY_YEAR_SQL = f"""
SELECT nullif("Year", '') AS "Year", * EXCLUDE ("Year") FROM ({MERCHANT_FEED_SQL})
"""
