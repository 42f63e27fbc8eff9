"""Aggregations over source transactions: fraud rates, spending, card activity.

All aggregates here are algebraic (counts, sums, minima, maxima), so Spark
combines them map-side before the shuffle: a merchant or card holding a third
of all rows costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipeflow.functions.fields import (
    dollars,
    event_time,
    hour_of_time,
    int_field,
    is_fraud,
    is_legit,
    sum_dollars,
)
from swipeflow.operators.topk import top_k_per_group


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def year_month(df: DataFrame) -> DataFrame:
    """Add integer ``year`` and ``month`` read from the text fields after trimming."""
    return df.withColumn("year", int_field("Year")).withColumn("month", int_field("Month"))


def fraud_rates(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Rows, fraud rows (flag ``Yes``), legit rows (flag ``No``) and the fraud rate per key.

    Other flags count only in ``txns``; the rate is null when a key has
    neither fraud nor legit rows.
    """
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txns"),
        _count_if(is_fraud()).alias("fraud_txns"),
        _count_if(is_legit()).alias("legit_txns"),
    )
    return out.withColumn(
        "fraud_rate",
        F.try_divide(F.col("fraud_txns").cast("double"), F.col("fraud_txns") + F.col("legit_txns")),
    )


def fraud_rate_by_month(df: DataFrame) -> DataFrame:
    """Fraud rates per integer year and month."""
    return fraud_rates(df, [int_field("Year").alias("year"), int_field("Month").alias("month")])


def fraud_rate_by_merchant(df: DataFrame) -> DataFrame:
    """Fraud rates per merchant name (null is one group)."""
    return fraud_rates(df, [F.col("Merchant_Name").alias("merchant_name")])


def state_key(state: str = "Merchant_State") -> Column:
    """Merchant state trimmed and upper-cased (ASCII letters); null and empty give ``""``."""
    s = F.trim(F.col(state))
    # Upper-case only a-z: translate leaves every other letter alone.
    upper = F.translate(s, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.coalesce(upper, F.lit(""))


def fraud_rate_by_state(df: DataFrame) -> DataFrame:
    """Fraud rates per normalised merchant state."""
    return fraud_rates(df, [state_key().alias("state")])


def fraud_rate_by_hour(df: DataFrame) -> DataFrame:
    """Fraud rates per hour of the transaction time."""
    return fraud_rates(df, [hour_of_time().alias("hour")])


def fraud_rate_by_mcc(df: DataFrame) -> DataFrame:
    """Fraud rates per merchant category code."""
    return fraud_rates(df, [F.col("MCC").alias("mcc")])


def chip_mix_by_month(df: DataFrame) -> DataFrame:
    """Rows per integer year, month and entry method as stored."""
    return df.groupBy(
        int_field("Year").alias("year"), int_field("Month").alias("month"),
        F.col("Use_Chip").alias("use_chip"),
    ).agg(F.count(F.lit(1)).alias("txns"))


def is_online(city: str = "Merchant_City") -> Column:
    """Merchant city equal to ``ONLINE`` after trimming spaces, ignoring case."""
    return F.coalesce(F.upper(F.trim(F.col(city))) == F.lit("ONLINE"), F.lit(False))


def online_share_by_month(df: DataFrame) -> DataFrame:
    """Rows, online rows and online share per integer year and month."""
    out = df.groupBy(int_field("Year").alias("year"), int_field("Month").alias("month")).agg(
        F.count(F.lit(1)).alias("txns"), _count_if(is_online()).alias("online_txns"),
    )
    return out.withColumn("online_share", F.col("online_txns") / F.col("txns"))


def spend_by_user_month(df: DataFrame) -> DataFrame:
    """Spending, refund count and unreadable-amount count per user and month."""
    d = dollars()
    return df.groupBy(
        F.col("User").alias("user"), int_field("Year").alias("year"), int_field("Month").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("txns"),
        sum_dollars().alias("spend"),
        _count_if(d < 0).alias("refunds"),
        _count_if(d.isNull()).alias("unreadable"),
    )


def card_activity_summary(df: DataFrame) -> DataFrame:
    """Use count, first and last event time and spending per card (User, Card)."""
    et = event_time()
    return df.groupBy(F.col("User").alias("user"), F.col("Card").alias("card")).agg(
        F.count(F.lit(1)).alias("txns"),
        F.min(et).alias("first_use"),
        F.max(et).alias("last_use"),
        sum_dollars().alias("spend"),
    )


def card_daily_velocity(df: DataFrame, k: int = 8) -> DataFrame:
    """Card-days with at least ``k`` uses, with fraud uses and first/last time."""
    with_time = df.select("User", "Card", "Is_Fraud", event_time().alias("et")).where(
        F.col("et").isNotNull()
    )
    out = with_time.groupBy(
        F.col("User").alias("user"), F.col("Card").alias("card"), F.to_date("et").alias("day"),
    ).agg(
        F.count(F.lit(1)).alias("uses"),
        _count_if(is_fraud()).alias("fraud_uses"),
        F.min("et").alias("first_time"),
        F.max("et").alias("last_time"),
    )
    return out.where(F.col("uses") >= k)


def error_type_counts(df: DataFrame) -> DataFrame:
    """Occurrences, rows and fraud rows per error name in the ``Errors`` list."""
    pieces = F.filter(F.transform(F.split(F.col("Errors"), ","), lambda p: F.trim(p)), lambda p: p != "")
    named = df.select(pieces.alias("pieces"), is_fraud().alias("fraud")).where(F.size("pieces") > 0)
    per_row = named.select(
        F.explode(F.array_distinct("pieces")).alias("error"), "pieces", "fraud"
    ).select(
        "error", "fraud",
        F.size(F.filter("pieces", lambda p: p == F.col("error"))).alias("times"),
    )
    return per_row.groupBy("error").agg(
        F.sum("times").cast("long").alias("occurrences"),
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("fraud")).alias("fraud_rows"),
    )


def top_users_by_month(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` users with the highest spending per month; ties by user text."""
    spend = (
        df.select("User", int_field("Year").alias("year"), int_field("Month").alias("month"), "Amount")
        .where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month", F.col("User").alias("user"))
        .agg(sum_dollars().alias("spend"))
    )
    # Catalyst keeps only the best k rows per month in each task before the
    # shuffle (a partial window group limit), so a month's ranking never
    # sees more than k rows per upstream task.
    ranked = top_k_per_group(spend, ["year", "month"], [F.col("spend").desc(), F.col("user").asc()], k)
    return ranked.select("year", "month", F.col("rank").cast("int"), "user", F.col("spend").cast("double"))


def top_merchants_by_spend(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the largest legitimate spending; ties by name.

    The final ordering is a take-ordered: each task keeps its own best ``k``
    merchants and only those reach the single output task.
    """
    spend = (
        df.where(is_legit() & dollars().isNotNull() & F.col("Merchant_Name").isNotNull())
        .groupBy(F.col("Merchant_Name").alias("merchant_name"))
        .agg(sum_dollars().alias("spend"), F.count(F.lit(1)).alias("txns"))
    )
    order = [F.col("spend").desc(), F.col("merchant_name").asc()]
    best = spend.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "merchant_name", F.col("spend").cast("double").alias("spend"), "txns",
    )


def merchant_monthly_change(df: DataFrame) -> DataFrame:
    """Rows per merchant and month, against the calendar month before."""
    monthly = (
        df.select(F.col("Merchant_Name").alias("merchant_name"),
                  int_field("Year").alias("year"), int_field("Month").alias("month"))
        .where(F.col("merchant_name").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("merchant_name", "year", "month")
        .agg(F.count(F.lit(1)).alias("txns"))
    )
    # Only months 1 to 12 follow one another; stray month numbers have no neighbours.
    december = F.col("month") == 12
    prev = monthly.where(F.col("month").between(1, 12)).select(
        F.col("merchant_name").alias("_m"),
        (F.col("year").cast("long") + december.cast("long")).alias("_y"),
        F.when(december, 1).otherwise(F.col("month") + 1).alias("_next"),
        F.col("txns").alias("prev_txns"),
    )
    joined = monthly.join(
        prev,
        (monthly["merchant_name"] == prev["_m"])
        & (monthly["year"] == prev["_y"])
        & (monthly["month"] == prev["_next"]),
        "left",
    )
    return joined.select(
        "merchant_name", "year", "month", "txns",
        F.coalesce("prev_txns", F.lit(0)).cast("long").alias("prev_txns"),
        (F.col("txns") - F.coalesce("prev_txns", F.lit(0))).cast("long").alias("change"),
    )


def amount_outliers_per_card(df: DataFrame, threshold: float = 4.0, min_rows: int = 10) -> DataFrame:
    """Rows whose dollar amount lies more than ``threshold`` deviations from the card mean.

    Card statistics are aggregated first (partial aggregation absorbs hot
    cards), then joined back on (User, Card); adaptive execution splits a
    skewed card's partition of the join.
    """
    rows = df.select("User", "Card", "Year", "Month", "Day", "Time", "Amount", "Merchant_Name",
                     dollars().alias("d")).where(F.col("d").isNotNull())
    stats = (
        rows.groupBy("User", "Card")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("d").alias("mu"), F.stddev_pop("d").alias("sigma"))
        .where((F.col("n") >= min_rows) & (F.col("sigma") > 0))
        .select(F.col("User").alias("_u"), F.col("Card").alias("_c"), "mu", "sigma")
    )
    joined = rows.join(stats, (rows["User"] == stats["_u"]) & (rows["Card"] == stats["_c"]), "inner")
    z = (F.col("d") - F.col("mu")) / F.col("sigma")
    return joined.select(
        "User", "Card", "Year", "Month", "Day", "Time", "Amount", "Merchant_Name", z.alias("z"),
    ).where(F.abs(F.col("z")) > threshold)


def card_merchant_novelty(df: DataFrame) -> DataFrame:
    """Per card and month: uses, and merchants the card used for the first time.

    A (card, merchant) pair is new in the month of its earliest event time;
    rows without a readable event time or merchant name are counted in
    ``uses`` but cannot introduce a merchant.  Both sides are aggregations
    keyed by card and month, joined once.
    """
    et = event_time()
    rows = df.select("User", "Card", "Merchant_Name", et.alias("et"))
    month_key = [F.year("et").alias("year"), F.month("et").alias("month")]
    uses = rows.where(F.col("et").isNotNull()).groupBy(
        F.col("User").alias("user"), F.col("Card").alias("card"), *month_key
    ).agg(F.count(F.lit(1)).alias("uses"))
    firsts = (
        rows.where(F.col("et").isNotNull() & F.col("Merchant_Name").isNotNull())
        .groupBy("User", "Card", "Merchant_Name").agg(F.min("et").alias("et"))
        .groupBy(F.col("User").alias("user"), F.col("Card").alias("card"), *month_key)
        .agg(F.count(F.lit(1)).alias("new_merchants"))
    )
    joined = uses.join(firsts, ["user", "card", "year", "month"], "left")
    return joined.select(
        "user", "card", "year", "month", "uses",
        F.coalesce("new_merchants", F.lit(0)).cast("long").alias("new_merchants"),
        (F.coalesce("new_merchants", F.lit(0)) / F.col("uses")).alias("new_share"),
    )
