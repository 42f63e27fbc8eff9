"""Refunds and the purchases they pay back.

A refund's original is the latest earlier purchase of the card at the same
merchant that is large enough.  Purchases are filed by day, with the largest
amount of each day kept in a list per card and merchant.  A refund looks at
its own day first; if that has no fit, the list names the latest day that has
one, and only this day is searched.  No refund meets all purchases, and a busy
card's purchases are spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeflow.functions.fields import event_time
from swipeflow.operators.card_history import minute_number

SHOP = ["user", "card", "merchant_name"]
DAY = 1440
_DIGITS = r"[0-9][0-9,]*(?:\.[0-9]+)?"
PURCHASE_PATTERN = rf"^\$({_DIGITS})\z"
REFUND_PATTERN = rf"^(?:\$-|-\$|\(\$)({_DIGITS})(\)?)\z"


def _amount(pattern: str) -> Column:
    return F.replace(F.regexp_extract("Amount", pattern, 1), F.lit(","), F.lit("")).try_cast("double")


def _latest_fit(purchases: Column, refund: Column, minute: Column) -> Column:
    """Of (minute, -amount) pairs the latest before ``minute`` of at least ``refund``, the smallest amount among equals."""
    return F.array_max(F.filter(purchases, lambda p: (p["minute"] < minute) & (-p["less"] >= refund)))


def match_refunds(df: DataFrame) -> DataFrame:
    """One row per refund with the time and amount of the purchase it most likely pays back, or nulls.

    Amounts written ``$7.00`` are purchases; ``$-7.00``, ``-$7.00`` and
    ``($7.00)`` are refunds.  Other amounts, zeros, and rows without a
    readable time or a merchant are left out.  A purchase may serve several
    refunds.
    """
    in_parentheses = F.col("Amount").startswith("(") == F.col("Amount").endswith(")")
    read = df.select(
        F.col("User").alias("user"), F.col("Card").alias("card"), F.col("Merchant_Name").alias("merchant_name"),
        event_time().alias("time"), _amount(PURCHASE_PATTERN).alias("purchase"),
        F.when(in_parentheses, _amount(REFUND_PATTERN)).alias("refund"),
    ).where(F.col("time").isNotNull() & F.col("merchant_name").isNotNull())
    read = read.withColumn("minute", minute_number(F.col("time"))).withColumn("day", F.floor(F.col("minute") / DAY))
    refunds = read.where("refund > 0").drop("purchase")
    # At most one entry per minute and amount in a day.
    days = (
        read.where("purchase > 0").join(refunds.select(*SHOP).distinct(), SHOP, "left_semi")
        .groupBy(*SHOP, "day")
        .agg(F.collect_set(F.struct("minute", (-F.col("purchase")).alias("less"))).alias("bought"), F.max("purchase").alias("largest"))
    )
    largest = days.groupBy(*SHOP).agg(F.collect_list(F.struct("day", "largest")).alias("largest"))
    own_day = refunds.join(days.drop("largest"), [*SHOP, "day"], "left").withColumn(
        "fit", _latest_fit(F.col("bought"), F.col("refund"), F.col("minute"))
    ).drop("bought")
    earlier = F.filter("largest", lambda d: (d["day"] < F.col("day")) & (d["largest"] >= F.col("refund")))
    dated = own_day.join(largest, SHOP, "left").withColumn(
        "day", F.when(F.col("fit").isNull(), F.array_max(earlier)["day"])
    ).drop("largest")
    found = dated.join(days.drop("largest"), [*SHOP, "day"], "left").withColumn(
        "fit", F.coalesce("fit", _latest_fit(F.col("bought"), F.col("refund"), F.col("minute")))
    )
    since = F.make_dt_interval(mins=(F.col("minute") - F.col("fit.minute")).cast("int"))
    return found.select(
        *SHOP, F.col("time").alias("refund_time"), "refund", (F.col("time") - since).alias("purchase_time"),
        (-F.col("fit.less")).alias("purchase"),
    )
