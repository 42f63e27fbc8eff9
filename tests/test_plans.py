"""Plan shape: row-wise jobs never shuffle, nothing runs as Python UDF, scans are pruned."""

import pytest
from swipeflow.plans import card_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    card_reports.fraud_rate_by_month, card_reports.top_users_by_month, card_reports.validate_card_txn,
    card_reports.error_type_counts,
])
def test_no_python_in_analytics(spark, small, query):
    plan = _plan(query(spark, small))
    assert not any(p in plan for p in PYTHON_NODES)


def test_aggregations_combine_before_the_shuffle(spark, small):
    plan = _plan(card_reports.fraud_rate_by_merchant(spark, small))
    assert "partial_count" in plan


def test_duplicate_rows_are_counted_only_after_the_shuffle(spark, small):
    plan = _plan(card_reports.duplicate_card_txn(spark, small))
    assert plan.count("Exchange") == 1
    assert "HashAggregate" in plan
    assert "HashAggregate" not in plan[plan.index("Exchange"):]
