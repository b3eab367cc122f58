"""Risk features as column expressions over typed transaction columns.

The feature contract (names, order, version) lives in ``riskframe.contract``.
Every feature is a built-in expression, so featurizing stays inside
whole-stage code generation and works on batch and streaming rows alike.
A null input gives a null feature: capping uses ``least``, which would
otherwise turn a null into the cap.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe import contract
from riskframe.functions.parsing import utc_hour


def _capped(value: Column, cap: float) -> Column:
    return F.when(value.isNotNull(), F.least(value, F.lit(cap)))


def numeric_feature_columns(
    *,
    amount: str = "amount",
    device_trust_score: str = "device_trust_score",
    account_age_days: str = "account_age_days",
    event_time: str = "event_time",
    velocity_1h: str = "velocity_1h",
    distance_km: str = "distance_km",
    chargeback_history: str = "chargeback_history",
    is_new_device: str = "is_new_device",
) -> dict[str, Column]:
    """The nine numeric features, keyed by feature name, in contract order."""
    angle = F.lit(2 * math.pi) * utc_hour(F.col(event_time)).cast("double") / F.lit(24.0)
    return {
        "log_amount": F.log1p(F.col(amount).cast("double")),
        "device_trust_score": F.col(device_trust_score).cast("double"),
        "account_age_years": _capped(F.col(account_age_days).cast("double") / F.lit(365.0), 20.0),
        "hour_sin": F.sin(angle),
        "hour_cos": F.cos(angle),
        "velocity_1h": _capped(F.col(velocity_1h).cast("double") / F.lit(20.0), 10.0),
        "distance_100km": _capped(F.col(distance_km).cast("double") / F.lit(100.0), 100.0),
        "chargeback_history": _capped(F.col(chargeback_history).cast("double"), 20.0),
        "is_new_device": F.col(is_new_device).cast("double"),
    }


def one_hot_feature_columns(
    *, merchant_category: str = "merchant_category", country: str = "country", currency: str = "currency"
) -> dict[str, Column]:
    """The seventeen indicator features over the fixed vocabularies, in contract order."""
    out: dict[str, Column] = {}
    for source, prefix, values in (
        (merchant_category, "merchant", contract.MERCHANT_CATEGORIES),
        (country, "country", contract.COUNTRIES),
        (currency, "currency", contract.CURRENCIES),
    ):
        for value in values:
            out[f"{prefix}_{value}"] = F.when(F.col(source).isNotNull(), (F.col(source) == value).cast("double"))
    return out


def feature_columns(**names: str) -> dict[str, Column]:
    """All 26 features, keyed by name, in contract order."""
    numeric_keys = {k: v for k, v in names.items() if k not in ("merchant_category", "country", "currency")}
    one_hot_keys = {k: v for k, v in names.items() if k in ("merchant_category", "country", "currency")}
    return {**numeric_feature_columns(**numeric_keys), **one_hot_feature_columns(**one_hot_keys)}


def feature_array(**names: str) -> Column:
    """The 26 features as one ``array<double>`` in contract order."""
    return F.array(*feature_columns(**names).values())


def wire_time(ts: Column) -> Column:
    """ISO 8601 UTC text with '+00:00'; microseconds only when nonzero.

    Expects the session time zone to be UTC.
    """
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(ts.isNotNull(), F.concat(
        base,
        F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit("")),
        F.lit("+00:00"),
    ))
