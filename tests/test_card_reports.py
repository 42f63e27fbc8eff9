import os

import pytest

from swipeflow.plans import card_reports as cr
from tests.oracle import assert_same, duck

CASES = [
    (cr.fraud_rate_by_month, cr.FRAUD_RATE_BY_MONTH_SQL),
    (cr.fraud_rate_by_merchant, cr.FRAUD_RATE_BY_MERCHANT_SQL),
    (cr.fraud_rate_by_state, cr.FRAUD_RATE_BY_STATE_SQL),
    (cr.fraud_rate_by_hour, cr.FRAUD_RATE_BY_HOUR_SQL),
    (cr.fraud_rate_by_mcc, cr.FRAUD_RATE_BY_MCC_SQL),
    (cr.chip_mix_by_month, cr.CHIP_MIX_BY_MONTH_SQL),
    (cr.online_share_by_month, cr.ONLINE_SHARE_BY_MONTH_SQL),
    (cr.spend_by_user_month, cr.SPEND_BY_USER_MONTH_SQL),
    (cr.card_activity_summary, cr.CARD_ACTIVITY_SUMMARY_SQL),
    (cr.card_daily_velocity, cr.CARD_DAILY_VELOCITY_SQL),
    (cr.error_type_counts, cr.ERROR_TYPE_COUNTS_SQL),
    (cr.top_users_by_month, cr.TOP_USERS_BY_MONTH_SQL),
    (cr.top_merchants_by_spend, cr.TOP_MERCHANTS_BY_SPEND_SQL),
    (cr.merchant_monthly_change, cr.MERCHANT_MONTHLY_CHANGE_SQL),
    (cr.amount_outliers_per_card, cr.AMOUNT_OUTLIERS_PER_CARD_SQL),
    (cr.validate_card_txn, cr.VALIDATE_CARD_TXN_SQL),
    (cr.split_by_fraud_flag, cr.SPLIT_BY_FRAUD_FLAG_SQL),
    (cr.duplicate_card_txn, cr.DUPLICATE_CARD_TXN_SQL),
    (cr.profile_card_txn, cr.PROFILE_CARD_TXN_SQL),
    (cr.city_spelling_variants, cr.CITY_SPELLING_VARIANTS_SQL),
    (cr.merchant_location_conflicts, cr.MERCHANT_LOCATION_CONFLICTS_SQL),
    (cr.card_merchant_novelty, cr.CARD_MERCHANT_NOVELTY_SQL),
    (cr.impossible_travel, cr.IMPOSSIBLE_TRAVEL_SQL),
    (cr.compromised_merchants, cr.COMPROMISED_MERCHANTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(path):
        pytest.skip(f"{request.param} tables not present")
    return path


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, folder, query, sql):
    assert_same(query(spark, folder), folder, sql)


def test_distinct_cards_within_bound(spark, folder):
    got = {(r.year, r.month): (r.cards_estimate, r.rows)
           for r in cr.approx_distinct_cards_by_month(spark, folder).collect()}
    exact = duck(folder).execute(
        'SELECT TRY_CAST(trim("Year") AS INTEGER), TRY_CAST(trim("Month") AS INTEGER), '
        'count(DISTINCT ("User", "Card")), count(*) FROM card_txn GROUP BY 1, 2').fetchall()
    assert len(got) == len(exact)
    for y, m, cards, rows in exact:
        est, n = got[(y, m)]
        assert n == rows
        assert abs(est - cards) <= 0.06 * cards


def test_quantiles_within_rank_bound(spark, folder):
    got = {r.mcc: r for r in cr.amount_quantiles_by_mcc(spark, folder).collect()}
    con = duck(folder)
    groups = con.execute(
        'SELECT "MCC", list(TRY_CAST(substr("Amount", 2) AS DOUBLE) ORDER BY 1) FROM card_txn '
        'WHERE TRY_CAST(substr("Amount", 2) AS DOUBLE) IS NOT NULL GROUP BY 1').fetchall()
    assert len(got) == len(groups)
    import bisect
    import math
    for mcc, values in groups:
        values = sorted(values)
        n = len(values)
        r = got[mcc]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = bisect.bisect_left(values, v) + 1
            hi = bisect.bisect_right(values, v)
            assert lo - 0.01 * n - 1e-9 <= target <= hi + 0.01 * n + 1e-9 or lo <= target <= hi


def test_heavy_hitters(spark, folder):
    got = {r.merchant_name: r.est_txns for r in cr.heavy_hitter_merchants(spark, folder).collect()}
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM card_txn").fetchone()[0]
    exact = dict(con.execute(
        'SELECT "Merchant_Name", count(*) FROM card_txn WHERE "Merchant_Name" IS NOT NULL GROUP BY 1'
    ).fetchall())
    for m, c in exact.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.009 * n:
            assert m not in got
    for m, est in got.items():
        assert abs(est - exact[m]) <= 0.001 * n


def test_cities_that_differ_in_letter_case_are_one(spark):
    from swipeflow.operators.quality import city_spelling_variants
    cities = spark.createDataFrame([("Straße",), (" STRASSE ",), ("Diyarbakır",), ("diyarbakir",)], "Merchant_City string")
    assert [tuple(r) for r in city_spelling_variants(cities).collect()] == [("strasse", 2, 2)]
