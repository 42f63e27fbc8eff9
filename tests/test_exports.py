"""Exports and the model's walk-forward test."""

import hmac
import os

import pytest
from pyspark.sql import functions as F

from swipeflow.operators import backtest
from swipeflow.operators.pseudonyms import pseudonymise
from swipeflow.plans import exports
from swipeflow.sinks.lakes import SinkGuardError
from tests.oracle import assert_same

# Secrets made up for the tests.
SECRETS = ["a secret of the tests", "x" * 100]


@pytest.mark.parametrize("secret", SECRETS)
def test_tokens_are_keyed_digests_of_users_and_cards(spark, secret, capfd):
    rows = [("1", "23"), ("12", "3"), ("1", "23"), ("01", "23"), ("", "0"), (None, "0"), (" 1", None)]
    export = pseudonymise(spark.createDataFrame([(*r, "x") for r in rows], "User string, Card string, Zip string"), secret)
    assert export.columns == ["user_token", "card_token", "Zip"]
    found = export.collect()
    for place in (0, 1):
        same = {}
        for row, token in zip(rows, found, strict=True):
            same.setdefault(row[: place + 1], set()).add(token[place])
        assert all(len(tokens) == 1 for tokens in same.values())
        assert len(set.union(*same.values())) == len(same)
    assert found[0]["user_token"] == hmac.digest(secret.encode(), b"user:=1", "sha256").hex()
    export.explain("extended")
    shown = capfd.readouterr().out
    assert "user_token" in shown and secret not in shown and secret.encode().hex() not in shown.lower()


def test_the_secret_comes_from_the_environment(spark, small, monkeypatch):
    def tokens():
        return {r["card_token"] for r in exports.pseudonymised_export(spark, small).select("card_token").distinct().collect()}

    monkeypatch.setenv(exports.SECRET_VARIABLE, SECRETS[0])
    first = tokens()
    assert first == tokens()
    cards = spark.read.parquet(f"{small}/card_txn.parquet").select("User", "Card").distinct().count()
    assert len(first) == cards
    monkeypatch.delenv(exports.SECRET_VARIABLE)
    assert not first & tokens()
    monkeypatch.setenv(exports.SECRET_VARIABLE, "short")
    with pytest.raises(ValueError, match="at least"):
        exports.pseudonymised_export(spark, small)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_typed_lake_matches_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_same(exports.report_lake_migration(spark, folder), folder, exports.REPORT_LAKE_MIGRATION_SQL)


def test_migration_refuses_a_target_in_use(spark, small, scratch):
    with pytest.raises(SinkGuardError):
        exports.migrate_report_lake(spark.read.parquet(f"{small}/report_lake.parquet"), scratch)


def test_top_rows_are_found_by_counting(spark):
    scores = [((n * 37 % 500) / 500 if n % 5 else 0.9, float(n % 3 == 0)) for n in range(1000)]
    scored = spark.createDataFrame(scores, "score double, label double")
    ranked = sorted(scores, reverse=True)
    for rows in (1, 37, 230, 400, 1000):
        least = ranked[rows - 1][0]
        sure = sum(label for score, label in scores if score > least)
        tied = [label for score, label in scores if score == least]
        places = rows - sum(score > least for score, _ in scores)
        found = backtest.frauds_on_top(scored, rows)
        assert sure + max(0, places - tied.count(0.0)) <= found <= sure + min(places, sum(tied))


def test_backtest_uses_only_the_past(spark, medium, scratch):
    rows = spark.read.parquet(f"{medium}/card_txn.parquet")
    whole = {(r["year"], r["month"]): r for r in backtest.backtest(rows, f"{scratch}/all").collect()}
    until = F.trim("Year").try_cast("int") * 12 + F.trim("Month").try_cast("int") <= 2002 * 12 + 11
    early = {(r["year"], r["month"]): r for r in backtest.backtest(rows.where(until), f"{scratch}/early").collect()}
    assert set(early) == {month for month in whole if month <= (2002, 11)}
    for month, found in early.items():
        assert found["auc"] == pytest.approx(whole[month]["auc"], abs=0.01)
    october = whole[2002, 10]
    scored = spark.read.parquet(f"{scratch}/all").where("month_number = 2002 * 12 + 9").select("label", "score").collect()
    frauds, others = ([r["score"] for r in scored if r["label"] == flag] for flag in (1, 0))
    wins = sum((f > o) + (f == o) / 2 for f in frauds for o in others)
    assert october["auc"] == pytest.approx(wins / len(frauds) / len(others))
    assert (len(scored), len(frauds)) == (october["labelled"], october["frauds"])


def test_backtest_reads_every_transaction_once(spark, scratch):
    # Transactions made up for the test: 40 in each of four months, every fourth flagged.
    uses = [("2003", str(m), f"${n}.00", "Yes" if n % 4 == 0 else "No") for m in range(1, 5) for n in range(40)]
    rows = spark.createDataFrame(uses, "Year string, Month string, Amount string, Is_Fraud string").select(
        "*", *[F.lit("").alias(c) for c in ("Time", "Use_Chip", "Merchant_City", "Merchant_State", "Errors")])
    reads = spark.sparkContext.accumulator(0)

    def counted(amount):
        reads.add(1)
        return amount

    tested = backtest.backtest(rows.withColumn("Amount", F.udf(counted)("Amount")), f"{scratch}/scores").collect()
    assert [(r["month"], r["labelled"], r["frauds"]) for r in tested] == [(2, 40, 10), (3, 40, 10), (4, 40, 10)]
    assert reads.value == len(uses)
