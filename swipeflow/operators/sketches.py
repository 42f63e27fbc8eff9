"""Estimates with stated error: distinct counts, quantiles, heavy hitters.

Spark's HyperLogLog++ and quantile summaries are mergeable, so each task
builds a sketch of its rows and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeflow.functions.fields import dollars, int_field

# Relative standard deviation asked of HyperLogLog++; a 6% bound is then
# more than five deviations away.
DISTINCT_RSD = 0.01

# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cards_by_month(df: DataFrame) -> DataFrame:
    """Estimated distinct cards (User, Card) and exact rows per integer month."""
    card = F.concat_ws("\u0001", F.col("User"), F.col("Card"))
    return df.groupBy(int_field("Year").alias("year"), int_field("Month").alias("month")).agg(
        F.approx_count_distinct(card, DISTINCT_RSD).alias("cards_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def amount_quantiles_by_mcc(df: DataFrame) -> DataFrame:
    """Exact count and estimated median, p90 and p99 of dollar amounts per MCC."""
    d = dollars()
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = df.where(d.isNotNull()).groupBy(F.col("MCC").alias("mcc")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return out.select("mcc", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def heavy_hitter_merchants(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of all rows, with their counts.

    Counts are exact: they are combined map-side, so the shuffle carries one
    row per merchant per task.  The row total is counted first, as its own
    small job (Parquet answers it from file footers), and enters the filter
    as a literal.
    """
    total = df.count()
    counts = df.groupBy(F.col("Merchant_Name").alias("merchant_name")).agg(
        F.count(F.lit(1)).alias("est_txns")
    )
    return counts.where(F.col("merchant_name").isNotNull() & (F.col("est_txns") >= F.lit(total * share)))
