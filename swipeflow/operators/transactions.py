"""Row-wise operators on transaction rows: flag filters, projections, cleaning.

Inputs carry the 15 text fields named as in :data:`swipeflow.schemas.TXN_COLUMNS`.
None of these operators shuffles: they are projections and filters that
Catalyst fuses into the scan's stage and pushes towards the source.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeflow.functions.fields import (
    converted_amount,
    date_label,
    is_fraud,
    plain_amount,
    time_with_seconds,
)
from swipeflow.schemas import CONVERSION_RATE, MERCHANT_COLUMNS, REPORT_COLUMNS, TXN_COLUMNS


def filter_legitimate(df: DataFrame, keep_unknown: bool = False, flag: str = "Is_Fraud") -> DataFrame:
    """Keep rows flagged exactly ``No``.

    ``""``, ``no`` and `` No`` are dropped.  With ``keep_unknown`` a missing
    (null) flag is kept as well.
    """
    cond = F.col(flag) == F.lit("No")
    if keep_unknown:
        cond = cond | F.col(flag).isNull()
    return df.where(cond)


def filter_not_fraud(df: DataFrame, flag: str = "Is_Fraud") -> DataFrame:
    """Drop rows flagged exactly ``Yes``; every other flag, null included, stays."""
    return df.where(~is_fraud(flag))


def filter_fraud(df: DataFrame, flag: str = "Is_Fraud") -> DataFrame:
    """Keep rows flagged exactly ``Yes``."""
    return df.where(is_fraud(flag))


def side_of_flag(flag: str = "Is_Fraud") -> Column:
    """``fraud`` for a flag of exactly ``Yes``, ``not_fraud`` for anything else."""
    return F.when(is_fraud(flag), F.lit("fraud")).otherwise(F.lit("not_fraud"))


def project_report(df: DataFrame) -> DataFrame:
    """The eight report columns, in lake order."""
    return df.select(*REPORT_COLUMNS)


def project_merchant(df: DataFrame) -> DataFrame:
    """The six merchant-feed columns, unchanged."""
    return df.select(*MERCHANT_COLUMNS)


def project_drop_flag(df: DataFrame, amount_as_double: bool = True) -> DataFrame:
    """The first 14 fields without the fraud flag; amount read as a double."""
    cols = []
    for c in TXN_COLUMNS[:-1]:
        cols.append(plain_amount(c).alias(c) if (c == "Amount" and amount_as_double) else F.col(c))
    return df.select(*cols)


def format_report(df: DataFrame, rate: int = CONVERSION_RATE, carry: tuple[str, ...] = ()) -> DataFrame:
    """Derive the report fields: date label, time with seconds, converted amount.

    Year, month, city, state and flag pass through unchanged; nothing is
    padded, trimmed or validated.  Columns that are not transaction fields
    (an id, message coordinates) and the fields named in ``carry`` follow
    the eight report columns.
    """
    return df.select(
        date_label().alias("Transaction_Date"),
        F.col("Year"),
        F.col("Month"),
        time_with_seconds().alias("Time"),
        converted_amount(rate=rate).alias("Amount"),
        F.col("Merchant_City"),
        F.col("Merchant_State"),
        F.col("Is_Fraud"),
        *[F.col(c) for c in df.columns if c not in TXN_COLUMNS or c in carry],
    )


def clean_transactions(df: DataFrame, keep_unknown: bool = False, rate: int = CONVERSION_RATE,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned report rows: legitimate transactions, formatted and converted.

    The flag filter is written first so the scan (or the JSON decoder) sees it
    before any derived column is computed; extra columns of ``df`` (message
    coordinates, an id) are carried after the eight report columns.
    """
    return format_report(filter_legitimate(df, keep_unknown=keep_unknown), rate=rate, carry=carry)


def stamp_ingest_time(df: DataFrame, run_started_at: _dt.datetime) -> DataFrame:
    """Add ``created_date``: one timestamp fixed by the caller for the whole run.

    The value is a literal, so every micro-batch of a long stream and every
    retry of a task stamps the same instant.  A naive ``run_started_at`` is
    taken as UTC.
    """
    if run_started_at.tzinfo is None:
        run_started_at = run_started_at.replace(tzinfo=_dt.timezone.utc)
    return df.withColumn("created_date", F.lit(run_started_at).cast("timestamp"))
