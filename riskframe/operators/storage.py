"""The stored tables: their checks, their shapes and content fingerprints.

``transaction_events`` holds tokenized events with late labels;
``model_decisions`` holds one row per scoring request.  Plain Parquet
enforces no keys or checks, so ``constraint_audit`` counts the violations
and ``stored_events`` keeps the distinct rows that pass the row-level checks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions import hashing

EVENT_COLUMNS = (
    "transaction_id", "customer_token", "event_time", "amount", "currency", "merchant_category", "country",
    "device_trust_score", "account_age_days", "is_new_device", "velocity_1h", "distance_km", "chargeback_history",
    "label", "created_at",
)
DECISION_COLUMNS = ("request_id", "transaction_id", "model_name", "model_version", "risk_score", "decision", "decided_at")


def _in_range(col: Column, low: float | None = None, high: float | None = None) -> Column:
    """Range check that NaN breaks and null passes (null breaks only not-null rules)."""
    ok = F.lit(True)
    if low is not None:
        ok &= col >= low
    if high is not None:
        ok &= col <= high
    ok &= ~F.isnan(col.cast("double"))
    return F.coalesce(ok, F.lit(True))


def event_check_rules() -> list[tuple[str, Column]]:
    """(rule, broken) for each row-level check of the stored events table."""
    c = F.col
    rules = [(f"not_null_{n}", c(n).isNull()) for n in EVENT_COLUMNS if n != "label"]
    rules += [
        ("amount_positive", ~F.coalesce(c("amount") > 0, F.lit(True))),
        ("device_trust_score_range", ~_in_range(c("device_trust_score"), 0.0, 1.0)),
        ("non_negative_account_age_days", ~_in_range(c("account_age_days"), 0)),
        ("non_negative_velocity_1h", ~_in_range(c("velocity_1h"), 0)),
        ("non_negative_distance_km", ~_in_range(c("distance_km"), 0)),
        ("non_negative_chargeback_history", ~_in_range(c("chargeback_history"), 0)),
        ("label_values", c("label").isNotNull() & ~c("label").isin(0, 1)),
    ]
    return rules


def decision_check_rules() -> list[tuple[str, Column]]:
    """(rule, broken) for each row-level check of the stored decisions table."""
    c = F.col
    rules = [(f"not_null_{n}", c(n).isNull()) for n in DECISION_COLUMNS]
    rules += [
        ("risk_score_range", ~_in_range(c("risk_score"), 0.0, 1.0)),
        ("decision_values", c("decision").isNotNull() & ~c("decision").isin("approve", "review")),
    ]
    return rules


def keeps_event_checks() -> Column:
    """True for an events row that breaks no row-level check."""
    broken = [b for _, b in event_check_rules()]
    return ~F.greatest(*[F.coalesce(b, F.lit(False)) for b in broken])


def stored_events(events: DataFrame) -> DataFrame:
    """Distinct stored events that keep every row-level check."""
    return events.filter(keeps_event_checks()).dropDuplicates()


def constraint_audit(events: DataFrame, decisions: DataFrame) -> DataFrame:
    """Violations per table and rule, zero counts included.

    Duplicate keys count every row whose non-null key occurs more than once;
    they are found with a grouped count per key (one shuffle per table).
    """
    def audit(df: DataFrame, table: str, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
        dup_rows = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                    .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations"))
                    .select(F.lit(table).alias("table_name"), F.lit(f"duplicate_{key}").alias("rule"), "violations"))
        counts = df.agg(*[F.count_if(F.coalesce(b, F.lit(False))).alias(r) for r, b in rules])
        stacked = counts.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
            for r, _ in rules
        ])))
        return dup_rows.unionByName(stacked)

    return audit(events, "transaction_events", "transaction_id", event_check_rules()).unionByName(
        audit(decisions, "model_decisions", "request_id", decision_check_rules()))


def storable() -> Column:
    """Whether an amount, rounded to cents, is positive and fits the stored decimal."""
    return (F.round("amount", 2) > 0) & (F.round("amount", 2) < 1e16)


def conform_events(valid: DataFrame, *, secret: str, as_of: datetime, created_at: Column | None = None,
                   order: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Shape valid typed transactions into the stored events schema.

    One row per transaction id (the first by ``order`` wins), customer ids
    replaced by keyed tokens, amounts as decimal(18,2) rounded half away from
    zero, ``label`` as smallint, ``created_at`` as given (default ``as_of``).
    """
    keys = hashing.hmac_key_frame(valid.sparkSession, secret)
    first = first_per_key(valid, "transaction_id", order)
    tokenized = hashing.with_tokens(first, keys, "customer_id", "customer_token")
    return tokenized.select(
        "transaction_id", "customer_token", "event_time",
        F.round(F.col("amount"), 2).cast("decimal(18,2)").alias("amount"),
        "currency", "merchant_category", "country", "device_trust_score", "account_age_days", "is_new_device",
        "velocity_1h", "distance_km", "chargeback_history",
        F.col("is_fraud").cast("smallint").alias("label"),
        (created_at if created_at is not None else F.lit(as_of).cast("timestamp")).alias("created_at"),
    )


def first_per_key(df: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """One row per ``key``: the row that sorts first by ``order``.

    ``min_by`` is an aggregate with map-side partial aggregation, so repeated
    keys are reduced before the shuffle and no group is sorted as a whole.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in others]).select(*df.columns)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's canonical text.

    Canonical text: every column in table order, cast to text (binary as hex,
    timestamps as UTC 'yyyy-MM-dd HH:mm:ss.SSSSSS'), null as the marker
    '\\u0000NULL', separated by the unit separator '\\u001f'.
    """
    parts = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        t = field.dataType.simpleString()
        if t == "binary":
            text = F.hex(col)
        elif t.startswith("timestamp"):
            text = F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif t.startswith(("array", "map", "struct")):
            text = F.to_json(col)
        else:
            text = col.cast("string")
        parts.append(F.coalesce(text, F.lit("\u0000NULL")))
    return F.sha2(F.concat_ws("\u001f", *parts), 256)


def dataset_fingerprint(df: DataFrame) -> DataFrame:
    """Order- and partition-independent content hash: rows and fingerprint.

    Each row digest (``row_digest``) is read as an unsigned 256-bit integer
    and split into eight 32-bit limbs; the limbs are summed exactly as
    decimals in one aggregation with map-side partial aggregation.  The one
    aggregated row is combined modulo 2^256 on the Spark driver.  fingerprint
    = SHA-256 hex of 'ROWS:S' with ROWS the row count and S that sum in
    decimal.  Equal multisets of rows give equal fingerprints; a repeated row
    changes it.
    """
    digests = df.select(row_digest(df).alias("_digest"))
    limbs = [F.conv(F.col("_digest").substr(1 + 8 * i, 8), 16, 10).cast("decimal(38,0)") for i in range(8)]
    sums = digests.select(*[limb.alias(f"l{i}") for i, limb in enumerate(limbs)]).agg(
        F.count(F.lit(1)).alias("rows"), *[F.coalesce(F.sum(f"l{i}"), F.lit(0)).alias(f"s{i}") for i in range(8)])
    row = sums.first()
    fingerprint = hashing.fingerprint_value(row["rows"], [row[f"s{i}"] for i in range(8)])
    return df.sparkSession.createDataFrame([(row["rows"], fingerprint)], "rows bigint, fingerprint string")


def conform_incoming(incoming: DataFrame, *, secret: str) -> DataFrame:
    """Valid decoded broker events in the stored schema, created_at = broker_time.

    Keeps broker_time, partition and offset for ordering deliveries.
    """
    keys = hashing.hmac_key_frame(incoming.sparkSession, secret)
    tokenized = hashing.with_tokens(incoming, keys, "customer_id", "customer_token")
    return tokenized.select(
        "transaction_id", "customer_token", "event_time",
        F.round(F.col("amount"), 2).cast("decimal(18,2)").alias("amount"),
        "currency", "merchant_category", "country", "device_trust_score", "account_age_days", "is_new_device",
        "velocity_1h", "distance_km", "chargeback_history",
        F.col("is_fraud").cast("smallint").alias("label"),
        F.col("broker_time").alias("created_at"),
        "broker_time", "partition", "offset",
    )


_ROW = ("struct<customer_token: string, event_time: timestamp, amount: decimal(18,2), currency: string, merchant_category: string, country: string, "
        "device_trust_score: double, account_age_days: int, is_new_device: boolean, velocity_1h: int, distance_km: double, chargeback_history: int, "
        "label: smallint, created_at: timestamp>")
_DELIVERY = "struct<broker_time: timestamp, partition: int, offset: bigint>"

#: What merging needs to know of a transaction: its stored row, its first delivery, and the latest label delivered, each with its place in the order.
STATE = {"stored": _ROW, "first": _ROW, "first_at": _DELIVERY, "late_label": "smallint", "late_at": _DELIVERY}


def _states(rows: DataFrame, **known: Column) -> DataFrame:
    return rows.select("transaction_id", *[known.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in STATE.items()])


def _row() -> Column:
    return F.struct(*[c for c in EVENT_COLUMNS if c != "transaction_id"])


def stored_states(stored: DataFrame) -> DataFrame:
    """Stored events as states, which ``combine_states`` merges."""
    return _states(stored, stored=_row())


def delivered_states(incoming: DataFrame, *, secret: str) -> DataFrame:
    """Valid broker events as states, which ``combine_states`` merges."""
    at = F.struct("broker_time", "partition", "offset")
    return _states(conform_incoming(incoming, secret=secret), first=_row(), first_at=at, late_label=F.col("label"), late_at=F.when(F.col("label").isNotNull(), at))


def combine_states(states: DataFrame) -> DataFrame:
    """One state for each transaction id: its stored row (the earliest created), its first delivery and its latest label.

    Combining in any order and grouping gives the same, so a stream can
    combine micro-batch after micro-batch.
    """
    return states.groupBy("transaction_id").agg(
        F.min_by("stored", F.when(F.col("stored").isNotNull(), F.struct("stored.created_at", "stored"))).alias("stored"),
        F.min_by("first", "first_at").alias("first"), F.min("first_at").alias("first_at"),
        F.max_by("late_label", "late_at").alias("late_label"), F.max("late_at").alias("late_at"))


def merged_events(states: DataFrame) -> DataFrame:
    """The events table that combined states stand for.

    A stored id keeps its stored row, except that a missing label takes the
    latest one delivered.  An id only in the stream comes from its first
    delivery, with its label filled the same way.
    """
    row = F.coalesce(F.col("stored"), F.col("first"))
    return states.select(*[
        F.col(c) if c == "transaction_id" else (F.coalesce(row["label"], F.col("late_label")) if c == "label" else row[c]).alias(c) for c in EVENT_COLUMNS
    ])
