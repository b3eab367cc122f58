"""Scoring again, scoring what was missed, retraining, snapshots and inventories, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import hmac
import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.operators import storage as ST
from riskframe.plans import models, monitoring, training
from riskframe.sources.tables import read_table

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
DECISIONS = "request_id string, transaction_id string, model_name string, model_version string, risk_score double, decision string, decided_at timestamp"


def hours(n: float) -> datetime:
    return START + timedelta(hours=n)


@pytest.fixture(scope="module")
def scores(spark, small):
    """The score of each stored event that keeps the checks, by version and transaction."""
    versions = [r.model_version for r in read_table(spark, small, "risk_models").select("model_version").distinct().collect()]
    return {v: {r.transaction_id: r.score for r in models.score_transactions(spark, small, v).collect()} for v in sorted(versions)[:2]}


def test_missed_transactions_are_scored_once_by_the_champion_of_their_time(spark, small, tmp_path):
    found = models.score_missed_transactions(spark, small, str(tmp_path)).collect()
    events = ST.stored_events(read_table(spark, small, "transaction_events"))
    missed = events.join(read_table(spark, small, "model_decisions"), "transaction_id", "left_anti")
    assert Counter(r.transaction_id for r in found) == Counter(r.transaction_id for r in missed.collect())
    champions = sorted(tuple(r) for r in read_table(spark, small, "model_promotions").select("promoted_at", "model_version", "threshold").collect())
    usable = {r.model_version for r in models.checksum_audit(spark, small).filter("status = 'ok'").collect()}
    scored = {v: {r.transaction_id: r.score for r in models.score_transactions(spark, small, v).collect()} for v in {r.model_version for r in found} & usable}
    for r in found:
        _, version, threshold = max(c for c in champions if c[0] <= r.event_time)
        assert (r.model_version, r.threshold) == (version, threshold)
        if version in usable:
            score = scored[version][r.transaction_id]
            assert r.status == "scored" and r.risk_score == pytest.approx(score, abs=6e-7) and r.decision == ("review" if score >= threshold else "approve")
        else:
            assert (r.status, r.risk_score, r.decision) == ("unusable_model", None, None)
    again = models.score_missed_transactions(spark, small, str(tmp_path)).collect()
    assert sorted(r.transaction_id for r in again) == sorted(r.transaction_id for r in found if r.status != "scored")
    assert spark.read.parquet(f"{tmp_path}/decisions").count() == sum(r.status == "scored" for r in found)


def test_version_drift_equals_numpy(spark, small):
    rows = {r.model_version: r for r in monitoring.drift_by_version(spark, small).collect()}
    sides = [read_table(spark, small, t).select("model_version", "risk_score").toPandas() for t in ("training_scores", "model_decisions")]
    assert set(rows) == {v for side in sides for v in side.model_version}
    for version, row in rows.items():
        train, live = (np.round(side.risk_score[side.model_version == version].to_numpy(), 9) for side in sides)
        assert (row.training_rows, row.live_rows) == (len(train), len(live))
        if not len(train) or not len(live):
            assert row.psi is None and row.status is None
            continue
        inner = np.unique(np.round(np.quantile(train, np.linspace(0, 1, 11)), 9))[1:-1]
        a, b = (np.maximum(np.bincount(np.searchsorted(inner, x, "right"), minlength=len(inner) + 1) / len(x), 1e-6) for x in (train, live))
        assert row.psi == pytest.approx(((b - a) * np.log(b / a)).sum())


def test_a_snapshot_holds_only_what_was_known(spark, small, tmp_path):
    as_of = datetime(2026, 3, 25, tzinfo=timezone.utc)
    later = {"transaction_events": "created_at", "label_notices": "received_at", "erasure_requests": "requested_at"}
    for name, time in later.items():
        known = read_table(spark, small, name).filter(F.col(time) <= F.lit(as_of))
        (known.withColumn("label", F.lit(1).cast("smallint")) if name == "transaction_events" else known).write.parquet(f"{tmp_path}/{name}.parquet")
    full = training.training_snapshot(spark, small, as_of, str(tmp_path / "full"))
    assert full.count() > 0 and full.exceptAll(training.training_snapshot(spark, str(tmp_path), as_of, str(tmp_path / "known"))).count() == 0
    summaries = [spark.read.json(f"{tmp_path}/{run}/as_of=20260325T000000/summary").first() for run in ("full", "known")]
    assert summaries[0] == summaries[1] and summaries[0]["rows"] == full.count()


def test_retraining_records_gates_and_scores(spark, small, tmp_path):
    as_of, registry = datetime(2026, 4, 1, tzinfo=timezone.utc), str(tmp_path)
    row = training.retrain_cycle(spark, small, as_of, registry).first()
    rows = models.decidable_rows(read_table(spark, small, "transaction_events"))
    n = rows.filter("label is not null").count()
    assert (row.training_rows, row.test_rows, row.scored_rows) == (int(n * 0.8), n - int(n * 0.8), rows.count() - n)
    assert row.promoted == (row.passed and row.trigger != "drift") and 0.6 < row.roc_auc < 0.8
    assert spark.read.parquet(f"{registry}/decisions").filter("decision = 'review'").count() == row.review_rows
    assert models.load_champion(spark, registry, datetime.now(timezone.utc))[0].model_version == row.model_version
