"""What jobs publish, report and ingest, value by value."""

from __future__ import annotations

import json
from riskframe.operators.registry import Model
from riskframe.plans import drift, features

#: The wire form of the valid row below, as consumers of the topic read it.
WIRE = {
    "transaction_id": "t-1", "customer_id": "c", "event_time": "2026-03-04T11:00:00.250000+00:00", "amount": 12.5, "currency": "PLN", "merchant_category": "grocery",
    "country": "PL", "device_trust_score": 0.5, "account_age_days": 30, "is_new_device": 1, "velocity_1h": 2, "distance_km": 1.5, "chargeback_history": 0, "is_fraud": None,
}
LANDED = {**{k: str(v) for k, v in WIRE.items()}, "event_time": "2026-03-04T12:00:00.250+01:00", "currency": " pln", "is_new_device": "yes", "is_fraud": ""}


def landed(spark, tmp_path) -> str:
    rows = [(*LANDED.values(), "a.csv", 2), (*{**LANDED, "amount": "abc"}.values(), "a.csv", 3)]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LANDED) + ", source_file string, line_no int").write.parquet(f"{tmp_path}/raw_transactions.parquet")
    return str(tmp_path)


def test_drift_report_document_holds_the_rows(spark, small, tmp_path):
    rows = drift.drift_report(spark, small, output=str(tmp_path / "out")).collect()
    document = json.loads(spark.read.text(f"{tmp_path}/out/report").first()[0])
    assert document == {
        "reference_rows": rows[0].reference_rows, "current_rows": rows[0].current_rows, "overall_status": rows[0].overall_status,
        "features": [{"name": r.feature, "psi": r.psi, "status": r.status} for r in sorted(rows, key=lambda r: r.feature)],
    }
