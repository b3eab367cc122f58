"""Physical plans: filters reach the Parquet scan and only the needed columns are read."""

from __future__ import annotations

from riskframe.plans import monitoring


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().toString()


def test_label_window_filter_is_pushed_to_the_scan(spark, small):
    plan = plan_text(monitoring.decisions_with_labels(spark, small))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "event_time" in line]
    assert pushed and "IsNotNull(label)" in pushed[0] and "GreaterThanOrEqual(event_time" in pushed[0]
    events_scan = [line for line in plan.splitlines() if "transaction_events" in line and "ReadSchema" in line][0]
    assert "amount" not in events_scan and "customer_token" not in events_scan
