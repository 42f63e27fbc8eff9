"""Analytical queries over the source transaction table ``card_txn``.

Each query reads only the columns it needs; the reads are pruned at the
Parquet scan.  The ``*_SQL`` constants state the same results in plain SQL
over a ``card_txn`` view, and the test suite checks the queries against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipeflow.operators import card_analytics as ca
from swipeflow.operators import baskets, card_history, quality, sketches
from swipeflow.schemas import TXN_COLUMNS
from swipeflow.session import fresh_dir, table_path
from swipeflow.sources.files import read_table


def _txn(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, table_path(folder, "card_txn"), columns)


def fraud_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, fraud and legitimate rows, and fraud rate per integer year and month."""
    return ca.fraud_rate_by_month(_txn(spark, folder, ["Year", "Month", "Is_Fraud"]))


def fraud_rate_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, fraud and legitimate rows, and fraud rate per merchant name, to rank risky merchants."""
    return ca.fraud_rate_by_merchant(_txn(spark, folder, ["Merchant_Name", "Is_Fraud"]))


def fraud_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud counts and rate per merchant state or country (trimmed, upper-cased; online as "")."""
    return ca.fraud_rate_by_state(_txn(spark, folder, ["Merchant_State", "Is_Fraud"]))


def fraud_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud counts and rate per hour of the day (null hour for unreadable times)."""
    return ca.fraud_rate_by_hour(_txn(spark, folder, ["Time", "Is_Fraud"]))


def fraud_rate_by_mcc(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud counts and rate per merchant category code."""
    return ca.fraud_rate_by_mcc(_txn(spark, folder, ["MCC", "Is_Fraud"]))


def chip_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per entry method (swipe, chip, online) per integer year and month."""
    return ca.chip_mix_by_month(_txn(spark, folder, ["Year", "Month", "Use_Chip"]))


def online_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Online transactions and their share per integer year and month."""
    return ca.online_share_by_month(_txn(spark, folder, ["Year", "Month", "Merchant_City"]))


def spend_by_user_month(spark: SparkSession, folder: str) -> DataFrame:
    """Spending, refunds, unreadable amounts and rows per cardholder and month."""
    return ca.spend_by_user_month(_txn(spark, folder, ["User", "Year", "Month", "Amount"]))


def card_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Uses, first and last use time, and spending of every card."""
    return ca.card_activity_summary(
        _txn(spark, folder, ["User", "Card", "Year", "Month", "Day", "Time", "Amount"])
    )


def card_daily_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Card-days with at least 8 uses, a common fraud signal, with fraud uses and time span."""
    return ca.card_daily_velocity(
        _txn(spark, folder, ["User", "Card", "Year", "Month", "Day", "Time", "Is_Fraud"]), k=8
    )


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Uses of one card in shops of two states within an hour, a sign of a cloned card."""
    return card_history.impossible_travel(_txn(spark, folder))


def compromised_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant, how many of its cards suffered fraud elsewhere within 30 days."""
    return card_history.compromised_merchants(_txn(spark, folder))


def error_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each card error occurs, on how many rows, and how often with fraud."""
    return ca.error_type_counts(_txn(spark, folder, ["Errors", "Is_Fraud"]))


def top_users_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The three cardholders with the highest spending in each month."""
    return ca.top_users_by_month(_txn(spark, folder, ["User", "Year", "Month", "Amount"]))


def top_merchants_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The ten merchants with the largest legitimate spending."""
    return ca.top_merchants_by_spend(_txn(spark, folder, ["Merchant_Name", "Amount", "Is_Fraud"]))


def merchant_monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each merchant's monthly rows against the calendar month before."""
    return ca.merchant_monthly_change(_txn(spark, folder, ["Merchant_Name", "Year", "Month"]))


def amount_outliers_per_card(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions more than four standard deviations from their card's mean amount."""
    return ca.amount_outliers_per_card(
        _txn(spark, folder, ["User", "Card", "Year", "Month", "Day", "Time", "Amount", "Merchant_Name"])
    )


def merchants_used_together(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants that cards use on the same day more often than by chance, to plan joint offers."""
    return baskets.merchants_used_together(_txn(spark, folder, ["User", "Card", "Year", "Month", "Day", "Merchant_Name"]))


def validate_card_txn(spark: SparkSession, folder: str) -> DataFrame:
    """Every source row with the list of format checks it fails; failing rows also go to a quarantine folder."""
    checked = quality.validate_transactions(_txn(spark, folder))
    quality.write_invalid_rows(checked, f"{fresh_dir(spark, 'validate')}/invalid")
    return checked


def split_by_fraud_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The source rows written to one folder per side, fraud and not_fraud, and read back."""
    out = f"{fresh_dir(spark, 'fraud-split')}/sides"
    quality.write_sides(_txn(spark, folder), out)
    return quality.read_sides(spark, out)


def duplicate_card_txn(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows that occur more than once, with their number of copies."""
    return quality.duplicate_rows(_txn(spark, folder))


def profile_card_txn(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls, empty values, distinct values and longest value of each source column."""
    return quality.profile_columns(_txn(spark, folder))


def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant cities stored under more than one spelling, for cleanup."""
    return quality.city_spelling_variants(_txn(spark, folder, ["Merchant_City"]))


def merchant_location_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants seen in more than one city, a sign of bad location data."""
    return quality.merchant_location_conflicts(
        _txn(spark, folder, ["Merchant_Name", "Merchant_City", "Merchant_State"])
    )


def approx_distinct_cards_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active cards (within 6%) and exact rows per month."""
    return sketches.approx_distinct_cards_by_month(_txn(spark, folder, ["User", "Card", "Year", "Month"]))


def amount_quantiles_by_mcc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count and estimated median, p90 and p99 of dollar amounts per category."""
    return sketches.amount_quantiles_by_mcc(_txn(spark, folder, ["MCC", "Amount"]))


def heavy_hitter_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants holding at least one percent of all transactions, with their counts."""
    return sketches.heavy_hitter_merchants(_txn(spark, folder, ["Merchant_Name"]))


# --- The same results in SQL over a card_txn view -------------------------

_YEAR = "TRY_CAST(trim(\"Year\") AS INTEGER)"
_MONTH = "TRY_CAST(trim(\"Month\") AS INTEGER)"
_DOLLARS_EXACT = "TRY_CAST(substr(\"Amount\", 2) AS DECIMAL(38, 10))"
DOLLARS_SQL = f"CAST({_DOLLARS_EXACT} AS DOUBLE)"
_SUM_DOLLARS = f"coalesce(CAST(sum({_DOLLARS_EXACT}) AS DOUBLE), 0)"
_FRAUD = "count(*) FILTER (WHERE \"Is_Fraud\" = 'Yes')"
_LEGIT = "count(*) FILTER (WHERE \"Is_Fraud\" = 'No')"
_TIME_OK = "regexp_full_match(\"Time\", '([01]?[0-9]|2[0-3]):[0-5][0-9]')"
EVENT_TIME_SQL = (
    f"CASE WHEN {_TIME_OK} THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', "
    f"TRY_CAST(trim(\"Year\") AS INTEGER), TRY_CAST(trim(\"Month\") AS INTEGER), "
    f"TRY_CAST(trim(\"Day\") AS INTEGER), CAST(split_part(\"Time\", ':', 1) AS INTEGER), "
    f"CAST(split_part(\"Time\", ':', 2) AS INTEGER)) AS TIMESTAMP) END"
)


def _rates_sql(key_exprs: str, group: str) -> str:
    return f"""
SELECT {key_exprs}, count(*) AS txns, {_FRAUD} AS fraud_txns, {_LEGIT} AS legit_txns,
       CASE WHEN {_FRAUD} + {_LEGIT} = 0 THEN NULL
            ELSE {_FRAUD} / ({_FRAUD} + {_LEGIT}) END AS fraud_rate
FROM card_txn GROUP BY {group}
"""


FRAUD_RATE_BY_MONTH_SQL = _rates_sql(f"{_YEAR} AS year, {_MONTH} AS month", "1, 2")
FRAUD_RATE_BY_MERCHANT_SQL = _rates_sql('"Merchant_Name" AS merchant_name', "1")
FRAUD_RATE_BY_STATE_SQL = _rates_sql(
    "coalesce(translate(trim(\"Merchant_State\"), 'abcdefghijklmnopqrstuvwxyz', "
    "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS state", "1")
FRAUD_RATE_BY_HOUR_SQL = _rates_sql(
    f"CASE WHEN {_TIME_OK} THEN CAST(split_part(\"Time\", ':', 1) AS INTEGER) END AS hour", "1")
FRAUD_RATE_BY_MCC_SQL = _rates_sql('"MCC" AS mcc', "1")

CHIP_MIX_BY_MONTH_SQL = f"""
SELECT {_YEAR} AS year, {_MONTH} AS month, "Use_Chip" AS use_chip, count(*) AS txns
FROM card_txn GROUP BY 1, 2, 3
"""

ONLINE_SHARE_BY_MONTH_SQL = f"""
SELECT {_YEAR} AS year, {_MONTH} AS month, count(*) AS txns,
       count(*) FILTER (WHERE upper(trim("Merchant_City")) = 'ONLINE') AS online_txns,
       count(*) FILTER (WHERE upper(trim("Merchant_City")) = 'ONLINE') / count(*) AS online_share
FROM card_txn GROUP BY 1, 2
"""

SPEND_BY_USER_MONTH_SQL = f"""
SELECT "User" AS "user", {_YEAR} AS year, {_MONTH} AS month, count(*) AS txns,
       {_SUM_DOLLARS} AS spend,
       count(*) FILTER (WHERE {DOLLARS_SQL} < 0) AS refunds,
       count(*) FILTER (WHERE {DOLLARS_SQL} IS NULL) AS unreadable
FROM card_txn GROUP BY 1, 2, 3
"""

CARD_ACTIVITY_SUMMARY_SQL = f"""
SELECT "User" AS "user", "Card" AS card, count(*) AS txns,
       min({EVENT_TIME_SQL}) AS first_use, max({EVENT_TIME_SQL}) AS last_use,
       {_SUM_DOLLARS} AS spend
FROM card_txn GROUP BY 1, 2
"""

IMPOSSIBLE_TRAVEL_SQL = f"""
WITH t AS (
  SELECT DISTINCT "User" AS "user", "Card" AS card, {EVENT_TIME_SQL} AS et, upper(trim("Merchant_State")) AS place
  FROM card_txn WHERE "Use_Chip" IS DISTINCT FROM 'Online Transaction'
)
SELECT a."user", a.card, a.et AS first_time, a.place AS first_place, b.et AS second_time, b.place AS second_place
FROM t a JOIN t b ON a."user" = b."user" AND a.card = b.card AND a.place <> b.place AND a.place <> '' AND b.place <> ''
 AND b.et <= a.et + INTERVAL 60 MINUTE AND (a.et < b.et OR (a.et = b.et AND a.place < b.place))
"""

COMPROMISED_MERCHANTS_SQL = f"""
WITH t AS (
  SELECT "User" AS "user", "Card" AS card, "Merchant_Name" AS merchant, "Is_Fraud" AS flag, {EVENT_TIME_SQL} AS et
  FROM card_txn WHERE "Merchant_Name" IS NOT NULL
), v AS (
  SELECT a.merchant, a."user", a.card, max(CASE WHEN f.et IS NULL THEN 0 ELSE 1 END) AS hit
  FROM t a LEFT JOIN t f ON f.flag = 'Yes' AND f."user" = a."user" AND f.card = a.card AND f.merchant <> a.merchant
   AND f.et > a.et AND f.et <= a.et + INTERVAL 43200 MINUTE
  WHERE a.flag = 'No' AND a.et IS NOT NULL GROUP BY 1, 2, 3
)
SELECT merchant AS merchant_name, count(*) AS cards, CAST(sum(hit) AS BIGINT) AS hit_cards, sum(hit) / count(*) AS hit_share
FROM v GROUP BY 1
"""

CARD_DAILY_VELOCITY_SQL = f"""
WITH t AS (SELECT "User", "Card", "Is_Fraud", {EVENT_TIME_SQL} AS et FROM card_txn)
SELECT "User" AS "user", "Card" AS card, CAST(et AS DATE) AS day, count(*) AS uses,
       {_FRAUD} AS fraud_uses, min(et) AS first_time, max(et) AS last_time
FROM t WHERE et IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 8
"""

ERROR_TYPE_COUNTS_SQL = """
WITH pieces AS (
  SELECT list_filter(list_transform(string_split("Errors", ','), lambda p: trim(p)), lambda p: p <> '') AS ps,
         "Is_Fraud" = 'Yes' AS fraud
  FROM card_txn WHERE "Errors" IS NOT NULL
), per_row AS (
  SELECT unnest(list_distinct(ps)) AS error, ps, fraud FROM pieces WHERE len(ps) > 0
)
SELECT error, sum(len(list_filter(ps, lambda p: p = error))) AS occurrences, count(*) AS rows,
       count(*) FILTER (WHERE fraud) AS fraud_rows
FROM per_row GROUP BY 1
"""

TOP_USERS_BY_MONTH_SQL = f"""
WITH s AS (
  SELECT {_YEAR} AS year, {_MONTH} AS month, "User" AS "user", coalesce(sum({_DOLLARS_EXACT}), 0) AS spend
  FROM card_txn WHERE {_YEAR} IS NOT NULL AND {_MONTH} IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY spend DESC, "user" ASC) AS rank FROM s
)
SELECT year, month, CAST(rank AS INTEGER) AS rank, "user", CAST(spend AS DOUBLE) AS spend FROM r WHERE rank <= 3
"""

TOP_MERCHANTS_BY_SPEND_SQL = f"""
WITH s AS (
  SELECT "Merchant_Name" AS merchant_name, sum({_DOLLARS_EXACT}) AS spend, count(*) AS txns
  FROM card_txn
  WHERE "Is_Fraud" = 'No' AND {DOLLARS_SQL} IS NOT NULL AND "Merchant_Name" IS NOT NULL
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, merchant_name ASC) AS INTEGER) AS rank,
       merchant_name, CAST(spend AS DOUBLE) AS spend, txns
FROM s ORDER BY spend DESC, merchant_name ASC LIMIT 10
"""

MERCHANT_MONTHLY_CHANGE_SQL = f"""
WITH m AS (
  SELECT "Merchant_Name" AS merchant_name, {_YEAR} AS year, {_MONTH} AS month, count(*) AS txns
  FROM card_txn
  WHERE "Merchant_Name" IS NOT NULL AND {_YEAR} IS NOT NULL AND {_MONTH} IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT a.merchant_name, a.year, a.month, a.txns, coalesce(b.txns, 0) AS prev_txns,
       a.txns - coalesce(b.txns, 0) AS change
FROM m a LEFT JOIN m b
  ON a.merchant_name = b.merchant_name AND a.year * 12 + a.month - 1 = b.year * 12 + b.month
"""

AMOUNT_OUTLIERS_PER_CARD_SQL = f"""
WITH r AS (
  SELECT "User", "Card", "Year", "Month", "Day", "Time", "Amount", "Merchant_Name", {DOLLARS_SQL} AS d
  FROM card_txn WHERE {DOLLARS_SQL} IS NOT NULL
), s AS (
  SELECT "User", "Card", count(*) AS n, avg(d) AS mu, stddev_pop(d) AS sigma
  FROM r GROUP BY 1, 2 HAVING count(*) >= 10 AND stddev_pop(d) > 0
)
SELECT r."User", r."Card", "Year", "Month", "Day", "Time", "Amount", "Merchant_Name",
       (d - mu) / sigma AS z
FROM r JOIN s ON r."User" = s."User" AND r."Card" = s."Card"
WHERE abs((d - mu) / sigma) > 4
"""

VALIDATE_CARD_TXN_SQL = """
SELECT *, len(problems) = 0 AS valid FROM (
  SELECT *, list_filter([
    CASE WHEN coalesce(NOT regexp_full_match("Year", '[0-9]{4}'), true) THEN 'year' END,
    CASE WHEN coalesce(NOT regexp_full_match("Month", '0?[1-9]|1[0-2]'), true) THEN 'month' END,
    CASE WHEN coalesce(NOT regexp_full_match("Day", '0?[1-9]|[12][0-9]|3[01]'), true) THEN 'day' END,
    CASE WHEN coalesce(NOT regexp_full_match("Time", '([01]?[0-9]|2[0-3]):[0-5][0-9]'), true) THEN 'time' END,
    CASE WHEN coalesce(NOT regexp_full_match("Amount", '\\$-?[0-9]+(\\.[0-9]+)?'), true) THEN 'amount' END,
    CASE WHEN coalesce("Is_Fraud" NOT IN ('No', 'Yes'), true) THEN 'flag' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM card_txn
)
"""

MERCHANTS_USED_TOGETHER_SQL = """
WITH v AS (
  SELECT DISTINCT "User" AS u, "Card" AS c, "Merchant_Name" AS m,
         TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(trim("Year") AS INTEGER), TRY_CAST(trim("Month") AS INTEGER),
                         TRY_CAST(trim("Day") AS INTEGER)) AS DATE) AS d
  FROM card_txn WHERE "Merchant_Name" IS NOT NULL
), visits AS (SELECT * FROM v WHERE d IS NOT NULL),
n AS (SELECT m, count(*) AS trips FROM visits GROUP BY 1),
pairs AS (
  SELECT a.m AS first_merchant, b.m AS second_merchant, count(*) AS shared_trips
  FROM visits a JOIN visits b
    ON a.d = b.d AND a.u IS NOT DISTINCT FROM b.u AND a.c IS NOT DISTINCT FROM b.c AND a.m < b.m
  GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT first_merchant, second_merchant, shared_trips, f.trips AS first_trips, s.trips AS second_trips,
       shared_trips * (SELECT count(*) FROM (SELECT DISTINCT u, c, d FROM visits)) / (f.trips * s.trips) AS lift
FROM pairs JOIN n f ON f.m = first_merchant JOIN n s ON s.m = second_merchant
"""

SPLIT_BY_FRAUD_FLAG_SQL = """
SELECT *, CASE WHEN "Is_Fraud" = 'Yes' THEN 'fraud' ELSE 'not_fraud' END AS side FROM card_txn
"""

DUPLICATE_CARD_TXN_SQL = """
SELECT *, count(*) AS copies FROM card_txn GROUP BY ALL HAVING count(*) > 1
"""

_UNPIVOTED = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value FROM card_txn" for c in TXN_COLUMNS
)

PROFILE_CARD_TXN_SQL = f"""
WITH long AS (
  {_UNPIVOTED}
)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value = '') AS empties, count(DISTINCT value) AS distinct_values,
       CAST(coalesce(max(length(value)), 0) AS INTEGER) AS max_length
FROM long GROUP BY 1
"""

_CITY_NORM = "nullif(lower(regexp_replace(\"Merchant_City\", '^\\s+|\\s+$', '', 'g')), '')"

CITY_SPELLING_VARIANTS_SQL = f"""
SELECT {_CITY_NORM} AS norm, count(DISTINCT "Merchant_City") AS spellings, count(*) AS rows
FROM card_txn WHERE {_CITY_NORM} IS NOT NULL GROUP BY 1 HAVING count(DISTINCT "Merchant_City") >= 2
"""

MERCHANT_LOCATION_CONFLICTS_SQL = f"""
SELECT "Merchant_Name" AS merchant_name, count(DISTINCT {_CITY_NORM}) AS cities,
       count(DISTINCT nullif(translate(trim("Merchant_State"), 'abcdefghijklmnopqrstuvwxyz',
             'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')) AS states,
       count(*) AS rows
FROM card_txn WHERE "Merchant_Name" IS NOT NULL GROUP BY 1
HAVING count(DISTINCT {_CITY_NORM}) >= 2
"""


def card_merchant_novelty(spark: SparkSession, folder: str) -> DataFrame:
    """Per card and month: uses, and merchants the card used for the first time."""
    return ca.card_merchant_novelty(
        _txn(spark, folder, ["User", "Card", "Year", "Month", "Day", "Time", "Merchant_Name"])
    )


CARD_MERCHANT_NOVELTY_SQL = f"""
WITH r AS (SELECT "User", "Card", "Merchant_Name", {EVENT_TIME_SQL} AS et FROM card_txn),
u AS (
  SELECT "User" AS "user", "Card" AS card, year(et) AS year, month(et) AS month, count(*) AS uses
  FROM r WHERE et IS NOT NULL GROUP BY 1, 2, 3, 4
),
f AS (
  SELECT "User" AS "user", "Card" AS card, year(et) AS year, month(et) AS month, count(*) AS new_merchants
  FROM (SELECT "User", "Card", "Merchant_Name", min(et) AS et FROM r
        WHERE et IS NOT NULL AND "Merchant_Name" IS NOT NULL GROUP BY 1, 2, 3)
  GROUP BY 1, 2, 3, 4
)
SELECT u."user", u.card, u.year, u.month, u.uses, coalesce(f.new_merchants, 0) AS new_merchants,
       coalesce(f.new_merchants, 0) / u.uses AS new_share
FROM u LEFT JOIN f ON u."user" = f."user" AND u.card = f.card AND u.year = f.year AND u.month = f.month
"""
