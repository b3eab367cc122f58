"""Feature tables: numeric and indicator features, the versioned feature matrix,
wire-form serialization, standardization statistics and the stored backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import contract
from riskframe.functions import features as FX
from riskframe.functions.parsing import utc_date

POSITION = ("source_file", "line_no")


def _present(df: DataFrame, names: tuple[str, ...]) -> list[str]:
    return [c for c in names if c in df.columns]


def numeric_features(valid: DataFrame) -> DataFrame:
    """The nine numeric features of each valid transaction, with its position."""
    cols = FX.numeric_feature_columns()
    return valid.select(*_present(valid, POSITION), *[c.alias(n) for n, c in cols.items()])


def one_hot_features(valid: DataFrame) -> DataFrame:
    """The seventeen indicator features of each valid transaction, with its position."""
    cols = FX.one_hot_feature_columns()
    return valid.select(*_present(valid, POSITION), *[c.alias(n) for n, c in cols.items()])


def with_features(df: DataFrame, *, amount: str = "amount") -> DataFrame:
    """Add ``features`` (26 doubles in contract order) and ``feature_schema_version``."""
    return df.withColumns({
        "features": FX.feature_array(amount=amount),
        "feature_schema_version": F.lit(contract.FEATURE_SCHEMA_VERSION),
    })


def feature_matrix(valid: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Versioned feature rows: transaction_id, features, label, feature_schema_version.

    ``label`` is ``is_fraud`` as a double (null when absent).  ``keep`` names
    extra input columns to carry along (for example the row position).
    """
    return with_features(valid).select(
        "transaction_id",
        "features",
        F.col("is_fraud").cast("double").alias("label"),
        "feature_schema_version",
        *[c for c in keep if c in valid.columns],
    )


def require_labelled_matrix(matrix: DataFrame) -> DataFrame:
    """Check that a feature matrix is non-empty and fully labelled.

    Runs one aggregate; raises ``ValueError`` when the matrix is empty or a
    label is missing.  Returns the matrix unchanged.
    """
    stats = matrix.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label").isNull()).alias("unlabelled")).first()
    if stats["n"] == 0:
        raise ValueError("feature matrix is empty")
    if stats["unlabelled"]:
        raise ValueError(f"{stats['unlabelled']} rows are missing is_fraud")
    return matrix


def serialize_transactions(valid: DataFrame) -> DataFrame:
    """Wire form of valid transactions: transaction_id and a JSON ``payload``.

    The payload holds the 14 fields in contract order; event_time as UTC text
    with '+00:00', is_new_device as 0 or 1, and is_fraud present even when null.
    """
    return valid.select("transaction_id", F.to_json(wire_struct(), {"ignoreNullFields": "false"}).alias("payload"))


def wire_struct():
    """The 14 contract fields in wire form, as a struct in contract order."""
    c = F.col
    return F.struct(
        c("transaction_id"), c("customer_id"), FX.wire_time(c("event_time")).alias("event_time"),
        c("amount"), c("currency"), c("merchant_category"), c("country"), c("device_trust_score"),
        c("account_age_days"), c("is_new_device").cast("int").alias("is_new_device"), c("velocity_1h"),
        c("distance_km"), c("chargeback_history"), c("is_fraud"),
    )


def csv_columns(valid: DataFrame) -> DataFrame:
    """The 14 fields as CSV text in contract order, as the wire form renders them."""
    c = F.col
    rendered = {
        "event_time": FX.wire_time(c("event_time")),
        "is_new_device": c("is_new_device").cast("int").cast("string"),
    }
    return valid.select(*[
        rendered.get(name, c(name).cast("string")).alias(name) for name in contract.TRANSACTION_FIELDS
    ])


def standardize_stats(matrix: DataFrame, *, names: tuple[str, ...] = contract.FEATURE_NAMES) -> DataFrame:
    """Per-feature mean and population deviation (1.0 when below 1e-8).

    One aggregate over the rows with map-side partial aggregation; the result
    has one row per feature: feature, position (1-based), mean, scale.
    """
    k = len(names)
    aggs = []
    for j in range(k):
        x = F.col("features")[j]
        aggs += [F.avg(x).alias(f"m{j}"), F.stddev_pop(x).alias(f"s{j}")]
    wide = matrix.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(names[j]).alias("feature"), F.lit(j + 1).alias("position"),
            F.col(f"m{j}").alias("mean"),
            F.when(F.col(f"s{j}") < 1e-8, F.lit(1.0)).otherwise(F.col(f"s{j}")).alias("scale"),
        )
        for j in range(k)
    ])
    return wide.select(F.inline(rows))


def stored_features(events: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows of stored events: the backfill layout.

    transaction_id, customer_token, event_date (UTC), features, label (stored
    label as a double, null kept), feature_schema_version, plus event_time
    and the columns named in ``keep``.
    """
    base = events.withColumn("amount", F.col("amount").cast("double"))
    return with_features(base).select(
        "transaction_id", "customer_token", utc_date(F.col("event_time")).alias("event_date"),
        "features", F.col("label").cast("double").alias("label"), "feature_schema_version", "event_time", *keep,
    )
