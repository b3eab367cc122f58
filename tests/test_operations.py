"""Telemetry alerts, retention, erasure, log projection and the request contract on rows built here."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from riskframe.operators import requests

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 12, 3, 0, tzinfo=UTC)


def probes(spark, rows):
    return spark.createDataFrame(rows, "instance string, probed_at timestamp, up boolean, model_ready boolean")


def test_request_contract(spark):
    body = {"transaction_id": "t", "customer_id": "c", "event_time": "2026-03-01T00:00:00Z", "amount": "12.5",
            "currency": "PLN", "merchant_category": "grocery", "country": "PL", "device_trust_score": 0.5,
            "account_age_days": 10, "is_new_device": True, "velocity_1h": 1, "distance_km": 2,
            "chargeback_history": 0}
    cases = [
        ("ok", json.dumps(body)),
        ("label", json.dumps(dict(body, is_fraud=1))),
        ("extra", json.dumps(dict(body, note="x", card_number="1"))),
        ("missing", json.dumps({k: v for k, v in body.items() if k != "amount"})),
        ("long_id", json.dumps(dict(body, transaction_id="x" * 130))),
        ("bad", json.dumps(dict(body, country="XX"))),
        ("broken", '{"transaction_id": '),
    ]
    df = spark.createDataFrame(cases, "request_id string, body string")
    out = {r["request_id"]: r for r in requests.judge_requests(df).collect()}
    assert out["ok"]["accepted"] and out["ok"]["error"] is None
    assert out["label"]["error"] == "Unexpected fields: is_fraud"
    assert out["extra"]["error"] == "Unexpected fields: card_number, note"
    assert out["missing"]["error"] == "Missing fields: amount"
    assert out["long_id"]["error"] == "transaction_id must have 1 to 128 characters"
    assert out["bad"]["error"] == "unsupported country: XX"
    assert not out["broken"]["accepted"]
