import datetime as dt

import pytest
from pyspark.sql import functions as F

from swipeflow.operators.transactions import (
    clean_transactions,
    filter_fraud,
    filter_legitimate,
    filter_not_fraud,
)
from swipeflow.plans import cleaning
from swipeflow.schemas import TXN_COLUMNS
from tests.oracle import assert_same


def _txn(spark, rows):
    # Rows built here are made up for the tests; unnamed fields are null.
    full = [tuple(r.get(c) for c in TXN_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in TXN_COLUMNS))


def test_clean_batch_matches_oracle(spark, small):
    assert_same(cleaning.clean_transactions_batch(spark, small), small,
                cleaning.CLEAN_TRANSACTIONS_BATCH_SQL)


def test_known_report_values(spark):
    rows = [
        dict(Day="12", Month="9", Year="2002", Time="6:26", Amount="$92.76", Is_Fraud="No"),
        dict(Day="15", Month="9", Year="2002", Time="6:55", Amount="$40.81", Is_Fraud="No"),
        dict(Day="25", Month="9", Year="2002", Time="6:19", Amount="$162.26", Is_Fraud="No"),
        dict(Day="25", Month="9", Year="2002", Time="13:14", Amount="($100.00)", Is_Fraud="No"),
        dict(Day="16", Month="10", Year="2002", Time="20:01", Amount="$521.24", Is_Fraud="No"),
        dict(Day="1", Month="9", Year="2002", Time="6:21", Amount="$134.09", Is_Fraud="No"),
    ]
    out = clean_transactions(_txn(spark, rows)).collect()
    got = [(r.Transaction_Date, r.Time, r.Amount) for r in out]
    import numpy as np
    want = [("12/9/2002", "6:26:00", 2226240.0), ("15/9/2002", "6:55:00", 979440.06),
            ("25/9/2002", "6:19:00", 3894239.8), ("25/9/2002", "13:14:00", None),
            ("16/10/2002", "20:01:00", 1.250976e7), ("1/9/2002", "6:21:00", 3218160.0)]
    for (d, t, a), (wd, wt, wa) in zip(got, want):
        assert (d, t) == (wd, wt)
        if wa is None:
            assert a is None
        else:
            assert np.float32(a) == np.float32(wa)


@pytest.mark.parametrize("amount,expected", [
    ("$-7.00", -168000.0), ("12.50", 60000.0), ("-$7.00", None), ("($7.00)", None),
    ("$1,200.00", None), ("$", None), ("", None), (None, None),
])
def test_amount_edges(spark, amount, expected):
    out = clean_transactions(_txn(spark, [dict(Amount=amount, Is_Fraud="No")])).collect()
    assert out[0].Amount == expected


def test_date_and_time_skip_nulls(spark):
    rows = [dict(Month="9", Year="2002", Time=None, Is_Fraud="No"),
            dict(Time="", Is_Fraud="No")]
    out = clean_transactions(_txn(spark, rows)).collect()
    assert [(r.Transaction_Date, r.Time) for r in out] == [("9/2002", "00"), ("", ":00")]


def test_flag_filters_partition_the_input(spark):
    flags = ["No", "Yes", None, "", "no", "YES", " No", " Yes"]
    df = _txn(spark, [dict(Is_Fraud=f) for f in flags])
    assert [r.Is_Fraud for r in filter_legitimate(df).collect()] == ["No"]
    assert sorted(map(str, (r.Is_Fraud for r in filter_legitimate(df, keep_unknown=True).collect()))) == ["No", "None"]
    assert [r.Is_Fraud for r in filter_fraud(df).collect()] == ["Yes"]
    assert filter_not_fraud(df).count() + filter_fraud(df).count() == len(flags)


def test_stamp_is_constant(spark, small):
    at = dt.datetime(2025, 1, 2, 3, 4, 5)
    df = cleaning.stamp_ingest_time_batch(spark, small, at)
    assert df.select(F.countDistinct("created_date")).first()[0] == 1
    assert df.count() == cleaning.clean_transactions_batch(spark, small).count()


def test_clean_plan_has_no_shuffle_and_pushes_the_flag(spark, small):
    plan = cleaning.clean_transactions_batch(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EqualTo(Is_Fraud,No)" in plan


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_do_not_depend_on_ansi_mode(spark, small, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert_same(cleaning.clean_transactions_batch(spark, small), small,
                    cleaning.CLEAN_TRANSACTIONS_BATCH_SQL)
        from swipeflow.plans import card_reports
        assert_same(card_reports.card_activity_summary(spark, small), small,
                    card_reports.CARD_ACTIVITY_SUMMARY_SQL)
        assert_same(card_reports.validate_card_txn(spark, small), small, card_reports.VALIDATE_CARD_TXN_SQL)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
