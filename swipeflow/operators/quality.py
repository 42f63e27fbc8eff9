"""Data-quality operators over source transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeflow.functions.fields import case_folded, place_name
from swipeflow.operators.transactions import side_of_flag
from swipeflow.schemas import TXN_COLUMNS, text_struct

# Format of each checked field, in the order problems are reported.
FIELD_FORMATS = [
    ("year", "Year", r"^[0-9]{4}\z"),
    ("month", "Month", r"^(0?[1-9]|1[0-2])\z"),
    ("day", "Day", r"^(0?[1-9]|[12][0-9]|3[01])\z"),
    ("time", "Time", r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"),
    ("amount", "Amount", r"^\$-?[0-9]+(\.[0-9]+)?\z"),
]

# Leading and trailing white space, stripped before comparing city names.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def city_norm(city: str = "Merchant_City") -> Column:
    """City without surrounding white space and letter case; null if empty."""
    n = case_folded(F.regexp_replace(F.col(city), _EDGE_SPACE, ""))
    return F.when(n != "", n)


def validate_transactions(df: DataFrame) -> DataFrame:
    """Every row with ``problems`` (failed checks, in order) and ``valid``.

    Nothing is trimmed: `` 2002`` fails the year check.  A null value fails
    its check.  The flag must be exactly ``No`` or ``Yes``.
    """
    checks = [
        F.when(~F.coalesce(F.col(col).rlike(pattern), F.lit(False)), F.lit(name))
        for name, col, pattern in FIELD_FORMATS
    ]
    checks.append(F.when(~F.coalesce(F.col("Is_Fraud").isin("No", "Yes"), F.lit(False)), F.lit("flag")))
    problems = F.array_compact(F.array(*checks))
    return df.select(*TXN_COLUMNS, problems.alias("problems")).withColumn(
        "valid", F.size("problems") == 0
    )


def split_by_fraud_flag(df: DataFrame) -> DataFrame:
    """Every row once, with ``side`` ``fraud`` (flag exactly ``Yes``) or ``not_fraud``."""
    return df.select(*TXN_COLUMNS, side_of_flag().alias("side"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies.

    Null equals null here, as in any grouping.  Nothing is removed from the
    source: equal rows may be real repeat purchases.

    Nearly all rows are distinct, so combining them before the shuffle would
    keep a task's whole share of the input in memory and save nothing.
    """
    spread = df.repartition(*TXN_COLUMNS)
    return spread.groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def profile_columns(df: DataFrame, columns: list[str] = TXN_COLUMNS) -> DataFrame:
    """Rows, nulls, empties, distinct values and longest value of each column.

    The table is unpivoted to (column_name, value) so a single aggregation
    profiles every column; the distinct count deduplicates values map-side
    before it shuffles.
    """
    long = df.select(*[F.col(c).cast("string") for c in columns]).unpivot(
        [], columns, "column_name", "value"
    )
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count(F.when(F.col("value") == "", 1)).alias("empties"),
        F.countDistinct("value").alias("distinct_values"),
        F.coalesce(F.max(F.char_length("value")), F.lit(0)).cast("int").alias("max_length"),
    )


def city_spelling_variants(df: DataFrame) -> DataFrame:
    """Normalised cities stored under at least two raw spellings."""
    named = df.select(F.col("Merchant_City").alias("raw"), city_norm().alias("norm")).where(
        F.col("norm").isNotNull()
    )
    return (
        named.groupBy("norm")
        .agg(F.countDistinct("raw").alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def merchant_location_conflicts(df: DataFrame) -> DataFrame:
    """Merchants seen in at least two distinct normalised cities."""
    st = place_name("Merchant_State")
    named = df.where(F.col("Merchant_Name").isNotNull()).select(
        F.col("Merchant_Name").alias("merchant_name"),
        city_norm().alias("city"),
        F.when(st != "", st).alias("state"),
    )
    return (
        named.groupBy("merchant_name")
        .agg(F.countDistinct("city").alias("cities"), F.countDistinct("state").alias("states"),
             F.count(F.lit(1)).alias("rows"))
        .where(F.col("cities") >= 2)
    )


def write_invalid_rows(validated: DataFrame, path: str) -> None:
    """Append rows that fail any check, with their problems, to a quarantine folder (Parquet)."""
    validated.where(~F.col("valid")).write.mode("append").parquet(path)


def write_sides(rows: DataFrame, path: str) -> None:
    """Write each side of the fraud split to its own folder, ``side=fraud`` and ``side=not_fraud``."""
    split_by_fraud_flag(rows).write.mode("overwrite").partitionBy("side").parquet(path)


def read_sides(spark: SparkSession, path: str) -> DataFrame:
    """Both sides of a written fraud split; a condition on ``side`` opens only that side's folder."""
    return spark.read.schema(text_struct([*TXN_COLUMNS, "side"])).parquet(path)
