"""Cleaning queries: the report rows the feed produces, in batch form."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from swipeflow.operators.transactions import clean_transactions, stamp_ingest_time
from swipeflow.session import table_path
from swipeflow.sources.files import read_table

_CLEAN_COLUMNS = [
    "Day", "Month", "Year", "Time", "Amount", "Merchant_City", "Merchant_State", "Is_Fraud",
]


def clean_transactions_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Legitimate source transactions, formatted and converted, in one batch.

    Only the eight columns the report needs are read from the source table,
    and the flag filter is pushed into the Parquet scan.
    """
    src = read_table(spark, table_path(folder, "card_txn"), _CLEAN_COLUMNS)
    return clean_transactions(src)


# Oracle for clean_transactions_batch over the card_txn table.
CLEAN_TRANSACTIONS_BATCH_SQL = """
SELECT concat_ws('/', "Day", "Month", "Year") AS Transaction_Date,
       "Year", "Month",
       concat_ws(':', "Time", '00') AS "Time",
       TRY_CAST(substr("Amount", 2) AS FLOAT) * CAST(24000 AS FLOAT) AS Amount,
       Merchant_City, Merchant_State, Is_Fraud
FROM card_txn
WHERE Is_Fraud = 'No'
"""

# Start time stamped by the registered stamping query, fixed so reruns agree.
DEFAULT_RUN_START = _dt.datetime(2026, 3, 1, 0, 0, 0)


def stamp_ingest_time_batch(spark: SparkSession, folder: str,
                            run_started_at: _dt.datetime = DEFAULT_RUN_START) -> DataFrame:
    """Cleaned source transactions stamped with the run's start time."""
    return stamp_ingest_time(clean_transactions_batch(spark, folder), run_started_at)
