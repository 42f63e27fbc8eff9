"""Alerts for transactions at merchants with a high fraud rate in the past.

The risky merchants are worked out from the stored transactions and written
down before the stream starts, so arriving messages never change them and a
restarted stream judges by the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeflow.functions.payloads import decode_json_fields
from swipeflow.operators.card_analytics import fraud_rate_by_merchant
from swipeflow.sinks.lakes import start_parquet_stream
from swipeflow.sources.topics import TopicSource, stream_messages

RISKY_SCHEMA = "Merchant_Name string, fraud_rate double"


def risky_merchants(transactions: DataFrame, min_labelled: int = 50, min_rate: float = 0.02) -> DataFrame:
    """Merchants with at least so many labelled transactions and such a share of fraud among them."""
    labelled = F.col("fraud_txns") + F.col("legit_txns")
    return (
        fraud_rate_by_merchant(transactions)
        .where(F.col("merchant_name").isNotNull() & (labelled >= min_labelled) & (F.col("fraud_rate") >= min_rate))
        .select(F.col("merchant_name").alias("Merchant_Name"), "fraud_rate")
    )


def risk_alerts(messages: DataFrame, risky: DataFrame) -> DataFrame:
    """One alert per JSON message at a risky merchant, whatever its own flag."""
    kept = ("partition", "offset", "timestamp")
    decoded = decode_json_fields(messages, ["User", "Card", "Merchant_Name", "Amount"], keep=kept)
    return decoded.join(risky, "Merchant_Name").select(*kept, "User", "Card", "Merchant_Name", "Amount", "fraud_rate")


def start_risk_alerts(spark: SparkSession, source: TopicSource, risky: str, out: str, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    """Append an alert to ``out`` for every message at a merchant of the table stored at ``risky``."""
    table = spark.read.schema(RISKY_SCHEMA).parquet(risky)
    return start_parquet_stream(risk_alerts(stream_messages(spark, source), table), out, checkpoint, trigger=trigger)
