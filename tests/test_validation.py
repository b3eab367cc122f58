"""Contract parsing and rules on rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest

from riskframe import contract
from riskframe.operators import validation

VALID = {
    "transaction_id": "order-77", "customer_id": "buyer-5", "event_time": "2026-03-04T08:30:00Z", "amount": "73.25",
    "currency": "EUR", "merchant_category": "travel", "country": "DE", "device_trust_score": "0.62",
    "account_age_days": "845", "is_new_device": "false", "velocity_1h": "1", "distance_km": "37.5",
    "chargeback_history": "1", "is_fraud": "0",
}
SCHEMA = ", ".join(f"{f} string" for f in contract.TRANSACTION_FIELDS)


def judged_row(spark, **changes):
    row = dict(VALID, **changes)
    df = spark.createDataFrame([tuple(row[f] for f in contract.TRANSACTION_FIELDS)], SCHEMA)
    return validation.judge(df).first()


def test_valid_row_parses(spark):
    r = judged_row(spark)
    assert r["valid"] and r["error"] is None
    assert r["event_time"] == dt.datetime(2026, 3, 4, 8, 30)
    assert r["is_new_device"] is False and r["amount"] == 73.25 and r["is_fraud"] == 0


def test_unsupported_country(spark):
    r = judged_row(spark, country="XX")
    assert not r["valid"] and r["error"] == "unsupported country: XX"


@pytest.mark.parametrize("text, expected", [
    ("2026-03-04T12:00:00Z", dt.datetime(2026, 3, 4, 12)),
    ("2026-03-04T12:00:00+00:00", dt.datetime(2026, 3, 4, 12)),
    ("2026-03-04T13:00:00+01:00", dt.datetime(2026, 3, 4, 12)),
    ("2026-03-04T12:00:00", dt.datetime(2026, 3, 4, 12)),
    ("2026-03-04 12:00:00", dt.datetime(2026, 3, 4, 12)),
    ("20260304T120000Z", dt.datetime(2026, 3, 4, 12)),
    ("2026-03-04t12:00z", dt.datetime(2026, 3, 4, 12)),
    ("2026-03-04T12:00:00.250+00:00", dt.datetime(2026, 3, 4, 12, 0, 0, 250000)),
    ("2026-03-04T07:00:00-05:00", dt.datetime(2026, 3, 4, 12)),
    ("\t2026-03-04T12:00:00Z ", dt.datetime(2026, 3, 4, 12)),
])
def test_accepted_times(spark, text, expected):
    r = judged_row(spark, event_time=text)
    assert r["valid"], r["error"]
    assert r["event_time"] == expected


@pytest.mark.parametrize("text", [
    "04/03/2026 12:00", "2026-02-30T12:00:00Z", "2026-W10-3T12:00:00", "1772539200", "2026", "", "12:00:00",
    "2026-03-04T24:00:00Z",
])
def test_rejected_times(spark, text):
    r = judged_row(spark, event_time=text)
    assert not r["valid"] and r["parse_error"] == "event_time"


@pytest.mark.parametrize("field, text, ok", [
    ("amount", "abc", False), ("amount", "1,234.50", False), ("amount", " 66.35", True),
    ("amount", " 1.92", True), ("amount", "1.5d", False), ("amount", "0x1p3", False),
    ("account_age_days", "12.5", False), ("account_age_days", "+12", True), ("account_age_days", "1e3", False),
    ("is_new_device", "YES", True), ("is_new_device", "y", False), ("is_new_device", "maybe", False),
    ("is_new_device", "T", True), ("velocity_1h", "", False),
])
def test_field_parsing(spark, field, text, ok):
    r = judged_row(spark, **{field: text})
    assert (r["parse_error"] is None) == ok, r["parse_error"]


@pytest.mark.parametrize("text, label, error", [
    ("", None, None), ("null", None, None), (None, None, None), ("1", 1, None),
    ("2", 2, "is_fraud must be 0, 1, or null"), ("-1", -1, "is_fraud must be 0, 1, or null"),
    ("yes", None, "invalid is_fraud: 'yes'"), ("0.0", None, "invalid is_fraud: '0.0'"),
    ("true", None, "invalid is_fraud: 'true'"),
])
def test_labels(spark, text, label, error):
    r = judged_row(spark, is_fraud=text)
    assert r["is_fraud"] == label and r["error"] == error


def test_label_is_parsed_first(spark):
    r = judged_row(spark, is_fraud="yes", amount="abc")
    assert r["parse_error"] == "is_fraud"


def test_first_field_in_contract_order_is_reported(spark):
    r = judged_row(spark, amount="abc", velocity_1h="x")
    assert r["parse_error"] == "amount" and r["error"] == "invalid amount: 'abc'"
    assert r["velocity_1h"] is None and r["account_age_days"] == int(VALID["account_age_days"])


@pytest.mark.parametrize("field, text, message", [
    ("amount", "NaN", "amount must be in (0, 1_000_000]"),
    ("amount", "inf", "amount must be in (0, 1_000_000]"),
    ("amount", "1e7", "amount must be in (0, 1_000_000]"),
    ("amount", "-12.50", "amount must be in (0, 1_000_000]"),
    ("amount", "1000000", None),
    ("device_trust_score", "NaN", "device_trust_score must be between 0 and 1"),
    ("device_trust_score", "1.3", "device_trust_score must be between 0 and 1"),
    ("distance_km", "inf", "distance_km must be non-negative"),
    ("distance_km", "nan", "distance_km must be non-negative"),
    ("currency", " usd\t", None),
    ("currency", "CHF", "unsupported currency: CHF"),
    ("merchant_category", "Crypto ", "unsupported merchant_category: crypto"),
    ("transaction_id", "  ", "transaction_id must not be empty"),
])
def test_rules(spark, field, text, message):
    assert judged_row(spark, **{field: text})["error"] == message


def test_every_failing_rule_is_reported_in_order(spark):
    r = judged_row(spark, customer_id="", country="UK", distance_km="-1", velocity_1h="-3")
    assert r["error"] == ("customer_id must not be empty; unsupported country: UK; "
                          "velocity_1h must be non-negative; distance_km must be non-negative")
    assert r["reasons"] == ["customer_id", "country", "velocity_1h", "distance_km"]


def test_missing_fields_count_as_empty(spark):
    df = spark.createDataFrame([("txn_9",)], "transaction_id string")
    r = validation.judge(df).first()
    assert r["parse_error"] == "event_time"


def test_decoded_nulls_are_not_parse_failures(spark):
    df = spark.createDataFrame([tuple(VALID[f] for f in contract.TRANSACTION_FIELDS)], SCHEMA).withColumn(
        "amount", validation.F.lit(None).cast("string"))
    r = validation.normalize(df, null_is_empty=False).first()
    assert r["amount"] is None and r["parse_error"] is None
