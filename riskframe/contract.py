"""The transaction contract, its vocabularies and the feature contract.

These values define what a valid transaction is and which features a model
sees.  They are data, not logic: operators read them, and callers may pass
other lists where an operator accepts them.
"""

from __future__ import annotations

# The thirteen required transaction fields and the optional label, in contract order.
REQUIRED_FIELDS = (
    "transaction_id",
    "customer_id",
    "event_time",
    "amount",
    "currency",
    "merchant_category",
    "country",
    "device_trust_score",
    "account_age_days",
    "is_new_device",
    "velocity_1h",
    "distance_km",
    "chargeback_history",
)
LABEL_FIELD = "is_fraud"
TRANSACTION_FIELDS = REQUIRED_FIELDS + (LABEL_FIELD,)

# Supported vocabularies, in contract order (the order fixes the one-hot features).
CURRENCIES = ("PLN", "EUR", "GBP", "USD")
MERCHANT_CATEGORIES = ("grocery", "electronics", "travel", "gaming", "fashion", "utilities")
COUNTRIES = ("PL", "DE", "FR", "GB", "US", "ES", "IT")

# Field kinds used by the parser.
TEXT_FIELDS = ("transaction_id", "customer_id")
UPPER_CODE_FIELDS = ("currency", "country")
LOWER_CODE_FIELDS = ("merchant_category",)
DECIMAL_FIELDS = ("amount", "device_trust_score", "distance_km")
INTEGER_FIELDS = ("account_age_days", "velocity_1h", "chargeback_history")
FLAG_FIELDS = ("is_new_device",)
TIME_FIELDS = ("event_time",)

# Order in which fields are parsed; the first failure is the one reported.
PARSE_ORDER = (LABEL_FIELD,) + REQUIRED_FIELDS

# Boolean tokens accepted for is_new_device (compared case-insensitively).
TRUE_TOKENS = ("1", "true", "t", "yes")
FALSE_TOKENS = ("0", "false", "f", "no")

# Largest accepted amount; amounts must lie in (0, MAX_AMOUNT].
MAX_AMOUNT = 1_000_000.0

# Feature contract: version tag and the 26 features in model order.
FEATURE_SCHEMA_VERSION = "transaction-risk-v1"
NUMERIC_FEATURES = (
    "log_amount",
    "device_trust_score",
    "account_age_years",
    "hour_sin",
    "hour_cos",
    "velocity_1h",
    "distance_100km",
    "chargeback_history",
    "is_new_device",
)
ONE_HOT_FEATURES = (
    tuple(f"merchant_{v}" for v in MERCHANT_CATEGORIES)
    + tuple(f"country_{v}" for v in COUNTRIES)
    + tuple(f"currency_{v}" for v in CURRENCIES)
)
FEATURE_NAMES = NUMERIC_FEATURES + ONE_HOT_FEATURES

# Policy defaults.
DEFAULT_THRESHOLD = 0.5
MINIMUM_ROC_AUC = 0.65
MINIMUM_RECALL = 0.25
MAX_INVALID_RATE = 0.01
PSI_WARNING = 0.10
PSI_CRITICAL = 0.25
AUC_DROP_CRITICAL = 0.05
RECALL_DROP_CRITICAL = 0.10
TEST_RATIO = 0.2
SPLIT_SEED = 42
MODEL_NAME = "risk-scorer"
L2_PENALTY = 0.002

# Secret placeholder that must never be used for pseudonymization.
PLACEHOLDER_SECRET = "change-me-locally"
