"""Audits and histories over made-up rows that hold each case once."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from riskframe.operators import history, rollouts
from riskframe.plans import monitoring

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
PROMOTIONS = "model_name string, model_version string, threshold double, promoted_at timestamp"


def hours(n: float) -> datetime:
    return START + timedelta(hours=n)


def test_customer_history_counts_each_other_transaction_once(spark):
    """Ids repeated at several times, and one customer with most of the rows."""
    pick = random.Random(1)
    events = {(f"t{pick.randrange(60)}", pick.choice("aaaab"), hours(pick.randrange(0, 60) / 6)) for _ in range(300)}
    notices = [(k, f"t{pick.randrange(70)}", pick.randrange(2), hours(pick.randrange(0, 60) / 6)) for k in range(200)]

    def known_fraud(other: str, at: datetime) -> bool:
        return max(((t, k, label) for k, i, label, t in notices if i == other and t < at), default=(0, 0, 0))[2] == 1

    want = {}
    for own, customer, at in events:
        others = [(i, t) for i, c, t in events if c == customer and i != own and t < at]
        want[own, customer, at] = len({i for i, t in others if t >= at - timedelta(hours=1)}), sum(known_fraud(i, at) for i in {i for i, _ in others})
    stored = spark.createDataFrame([(*e, 1) for e in events], "transaction_id string, customer_token string, event_time timestamp, x int")
    got = history.customer_history(stored, spark.createDataFrame(notices, "notice_id long, transaction_id string, label int, received_at timestamp"))
    rows = got.collect()
    assert {(r.transaction_id, r.customer_token, r.event_time.replace(tzinfo=timezone.utc)): (r.velocity_computed, r.chargebacks_computed) for r in rows} == want
    assert len(rows) == len(events)


def test_running_counts_hold_no_other_columns_of_the_events(spark, monkeypatch):
    summed, running_before = [], history.running_before
    monkeypatch.setattr(history, "running_before", lambda rows, **order: summed.append(rows.schema.simpleString()) or running_before(rows, **order))
    events = spark.createDataFrame([("a", "c", hours(0), "x"), ("b", "c", hours(0.5), "y"), ("b", "c", hours(0.5), "z")],
                                   "transaction_id string, customer_token string, event_time timestamp, payload string")
    notices = spark.createDataFrame([], "notice_id long, transaction_id string, label int, received_at timestamp")
    assert {(r.payload, r.velocity_computed) for r in history.customer_history(events, notices).collect()} == {("x", 0), ("y", 1), ("z", 1)}
    assert len(summed) == 1 and "payload" not in summed[0]


def audited(spark, promotions: list[tuple], decisions: list[tuple]) -> dict:
    models = spark.createDataFrame([("m", "1", "v", "a"), ("m", "1", "v", "a"), ("m", "2", "v", "b")], "model_name string, model_version string, feature_schema_version string, data_sha256 string")
    rows = spark.createDataFrame(decisions, "request_id string, model_name string, model_version string, risk_score double, decision string, decided_at timestamp")
    return {r.request_id: (r.finding, r.champion_version) for r in rollouts.decision_audit(rows, spark.createDataFrame(promotions, PROMOTIONS), models).collect()}


def test_decision_audit_finds_each_fault(spark):
    promotions = [("m", "1", 0.5, hours(1)), ("m", "2", 0.45, hours(5)), ("other", "9", 0.5, hours(2))]
    found = audited(spark, promotions, [
        ("ok", "m", "1", 0.5, "review", hours(1)), ("below", "m", "1", 0.499999, "approve", hours(4.99)), ("rounded", "m", "2", 0.45, "approve", hours(5)),
        ("unregistered", "m", "7", 0.1, "approve", None), ("no time", "m", "1", 0.1, "approve", None), ("too early", "m", "1", 0.1, "approve", hours(0)),
        ("replaced", "m", "1", 0.1, "approve", hours(5)), ("wrong", "m", "2", 0.46, "approve", hours(6)), ("case", "m", "2", 0.46, "Review", hours(6)),
        ("not a number", "m", "2", float("nan"), "review", hours(6)),
    ])
    assert found == {
        "ok": ("ok", "1"), "below": ("ok", "1"), "rounded": ("ok", "2"), "unregistered": ("unregistered", None), "no time": ("no_time", None),
        "too early": ("not_champion", None), "replaced": ("not_champion", "2"), "wrong": ("wrong_decision", "2"), "case": ("wrong_decision", "2"), "not a number": ("wrong_decision", "2"),
    }
    with pytest.raises(Exception, match="two entries share one promoted_at"):
        audited(spark, [*promotions, ("m", "1", 0.5, hours(5))], [("ok", "m", "1", 0.5, "review", hours(1))])


def test_rows_in_overlapping_rollout_windows_count_in_each(spark):
    promotions = spark.createDataFrame([("m", "1", 0.5, hours(0)), ("m", "2", 0.5, hours(10)), ("m", "1", 0.5, hours(20))], PROMOTIONS)
    predictions = spark.createDataFrame([(hours(15), "m", "2", 0.02), (hours(10), "m", "2", 0.02), (hours(10), "m", "1", 0.3), (hours(20), "m", "2", 9.0)],
                                        "predicted_at timestamp, model_name string, model_version string, duration_s double")
    decisions = spark.createDataFrame([(hours(15), "m", "2", "review"), (hours(16), "m", "2", "approve")], "decided_at timestamp, model_name string, model_version string, decision string")
    requests = spark.createDataFrame([(hours(15), "/v1/risk-score", 503), (hours(15), "/v1/risk-score", 200), (hours(15), "/metrics", 500)], "logged_at timestamp, path string, status_code int")
    first, second, third = rollouts.rollout_check(promotions, predictions, requests, decisions, hours=12).orderBy("promoted_at").collect()
    assert (first.previous_version, first.predictions_before, first.predictions_after, first.error_share_before) == (None, 0, 1, None)
    assert (second.predictions_before, second.predictions_after, second.review_share_after, second.error_share_after) == (0, 3, 0.5, 0.5)
    assert (third.previous_version, third.predictions_before, third.predictions_after, third.review_share_before, third.error_share_before) == ("2", 2, 0, 0.5, 0.5)
    assert 0.01 < third.p95_seconds_before < 0.025 and third.p95_seconds_after is None


def test_a_notice_waits_for_its_event(spark, odd, tmp_path):
    folder, events = str(tmp_path), spark.read.parquet(f"{odd}/transaction_events.parquet").filter("label is null").dropDuplicates(["transaction_id"]).limit(3)
    ids = [r.transaction_id for r in events.collect()]
    notices = [(1, ids[0], 1, hours(1)), (2, ids[0], 7, hours(3)), (3, ids[1], 0, hours(2)), (4, ids[1], 1, hours(2)), (5, ids[2], 1, hours(1)), (6, ids[0], 0, hours(9))]
    for day, stored in (("one", ids[:2]), ("two", ids)):
        events.filter(events.transaction_id.isin(stored)).write.parquet(f"{folder}/{day}/transaction_events.parquet")
    schema = "notice_id long, transaction_id string, label smallint, received_at timestamp"
    spark.createDataFrame(notices, schema).write.parquet(f"{folder}/one/label_notices.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{folder}/two/label_notices.parquet")

    def labels(df) -> dict:
        return {r.transaction_id: r.label for r in df.collect()}

    assert labels(monitoring.apply_labels(spark, f"{folder}/one", hours(5), f"{folder}/first")) == {ids[0]: 1, ids[1]: 1}
    assert {r.notice_id: r.outcome for r in spark.read.parquet(f"{folder}/first/notices").collect()} == {1: "applied", 2: "rejected", 3: "applied", 4: "applied", 5: "waiting", 6: "waiting"}
    assert labels(monitoring.apply_labels(spark, f"{folder}/two", hours(9), f"{folder}/second", earlier=f"{folder}/first")) == {ids[0]: 0, ids[1]: None, ids[2]: 1}
