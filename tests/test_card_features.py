"""Features and refund matches against SQL and against plain loops over small made-up histories."""

import datetime as dt
import os
import random

import pytest
from swipeflow.operators.refunds import match_refunds

FIELDS = "User string, Card string, Merchant_Name string, Year string, Month string, Day string, Time string, Amount string, Is_Fraud string"


def history(rng, n, minutes):
    """Uses of one busy card at two merchants over a few days, many in the same minute."""
    start = dt.datetime(2002, 12, 30, 22, 0)
    rows = []
    for _ in range(n):
        at = start + dt.timedelta(minutes=rng.randrange(minutes))
        amount = f"{rng.randint(1, 12)}.00"
        amount = rng.choice(["${}", "${}", "${}", "$-{}", "(${})", "-${}", "{}x"]).format(amount)
        rows.append(("u", "0", rng.choice(["m", "m", "n", None]), str(at.year), str(at.month), str(at.day),
                     f"{at.hour}:{at.minute:02}", amount, "No"))
    return rows


def at(row):
    hour, minute = map(int, row[6].split(":"))
    return dt.datetime(int(row[3]), int(row[4]), int(row[5]), hour, minute)


def test_refunds_of_a_busy_card(spark):
    rows = history(random.Random(6), 500, 9000)
    found = sorted(
        (r["refund_time"], r["merchant_name"], r["refund"], r["purchase_time"] or dt.datetime.min, r["purchase"] or 0)
        for r in match_refunds(spark.createDataFrame(rows, FIELDS)).collect()
    )

    def number(row):
        return float(row[7].strip("$-()x"))

    expected = []
    for row in rows:
        if row[2] and "x" not in row[7] and ("-" in row[7] or "(" in row[7]):
            fits = [
                (at(p), -number(p)) for p in rows
                if p[2] == row[2] and p[7].startswith("$") and "-" not in p[7] and at(p) < at(row) and number(p) >= number(row)
            ]
            best = max(fits, default=(dt.datetime.min, 0))
            expected.append((at(row), row[2], number(row), best[0], -best[1]))
    assert len(expected) > 100
    assert found == sorted(expected)
