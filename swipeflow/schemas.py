"""Fixed schemas of the card-transaction feed and its outputs.

All feed fields are text: the feed never types its values, and every job
decides for itself how to read a year, an amount or a flag.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 15 transaction fields in feed order, named as the columns of the source
# table (the fraud label without its question mark).
TXN_COLUMNS = [
    "User",
    "Card",
    "Year",
    "Month",
    "Day",
    "Time",
    "Amount",
    "Use_Chip",
    "Merchant_Name",
    "Merchant_City",
    "Merchant_State",
    "Zip",
    "MCC",
    "Errors",
    "Is_Fraud",
]

# JSON keys of the "card-txn" topic, in the same order as TXN_COLUMNS.
TXN_JSON_KEYS = [
    "User",
    "Card",
    "Year",
    "Month",
    "Day",
    "Time",
    "Amount",
    "Use_Chip",
    "Merchant_Name",
    "Merchant_City",
    "Merchant_State",
    "Zip",
    "MCC",
    "Errors",
    "Is_Fraud?",
]

# JSON keys of the "card-txn-spaced" topic, in the same order as TXN_COLUMNS.
TXN_SPACED_KEYS = [
    "User",
    "Card",
    "Year",
    "Month",
    "Day",
    "Time",
    "Amount",
    "Use Chip",
    "Merchant Name",
    "Merchant City",
    "Merchant State",
    "Zip",
    "MCC",
    "Errors?",
    "Is Fraud?",
]

# Columns of the cleaned report lake, in file order.
REPORT_COLUMNS = [
    "Transaction_Date",
    "Year",
    "Month",
    "Time",
    "Amount",
    "Merchant_City",
    "Merchant_State",
    "Is_Fraud",
]

# Columns of the six-column merchant feed.
MERCHANT_COLUMNS = ["Year", "Month", "Amount", "Merchant_Name", "Merchant_City", "Errors"]

# Columns of the headerless fraud lake, bound by position.
FRAUD_LAKE_DDL = (
    "IsFraud STRING, TransactionYear STRING, TransactionMonth STRING, "
    "TransactionDate STRING, TransactionTime STRING, MerchantName STRING, "
    "MerchantCity STRING, Amount DOUBLE"
)

FRAUD_LAKE_COLUMNS = [
    "IsFraud",
    "TransactionYear",
    "TransactionMonth",
    "TransactionDate",
    "TransactionTime",
    "MerchantName",
    "MerchantCity",
    "Amount",
]


def text_struct(names: list[str]) -> StructType:
    """A struct of nullable strings with the given field names."""
    return StructType([StructField(n, StringType(), True) for n in names])


TXN_TEXT = text_struct(TXN_COLUMNS)
TXN_JSON = text_struct(TXN_JSON_KEYS)
TXN_SPACED_JSON = text_struct(TXN_SPACED_KEYS)
REPORT_TEXT = text_struct(REPORT_COLUMNS)

# Row shape of Spark's Kafka source; the file stand-in for a topic uses it too.
MESSAGE = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

# Topic names used by the feed.
TOPIC_JSON = "card-txn"
TOPIC_SPACED = "card-txn-spaced"
TOPIC_DELIMITED = "card-txn-delimited"

# Fixed exchange rate applied to cleaned amounts (dollars to dong).
CONVERSION_RATE = 24000
