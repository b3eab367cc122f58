"""Contract validation of text transactions.

The work is a few projections over the input, with no shuffle:

1. ``normalize`` strips and coerces the 14 text fields; the first field that
   cannot be parsed (label first, then contract order) is ``parse_error``.
2. ``judge`` evaluates the contract rules on parsed rows and reports every
   failing rule, in contract order, joined by ``"; "``.
3. Filters on the verdict separate valid and rejected rows.

Because every step is a column expression, the same code validates batch
tables, streaming messages and scoring requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import contract
from riskframe.functions import parsing as P

RAW_STRUCT = "raw"


def _text(df: DataFrame, name: str) -> Column:
    """A field as text; a field missing from the input counts as null."""
    return F.col(name).cast("string") if name in df.columns else F.lit(None).cast("string")


def _stripped(name: str) -> str:
    return f"_text_{name}"


def normalize(df: DataFrame, *, keep_raw: bool = False, null_is_empty: bool = True) -> DataFrame:
    """Coerce the 14 text transaction fields to typed, normalized values.

    Null counts as empty text, surrounding Unicode white space is ignored,
    codes are upper- or lower-cased, times become UTC timestamps.  Fields that
    cannot be parsed are null and ``parse_error`` names the first of them
    (label first, then contract order).  Other input columns follow the
    transaction fields unchanged.  With ``keep_raw`` the original text is kept
    in a ``raw`` struct.

    The work is split into three projections (strip, parse, verdict) so that
    each field is stripped once and each pattern runs once per field and row;
    ``verdict_fence`` keeps later filters from being copied into them.
    """
    passthrough = [c for c in df.columns if c not in contract.TRANSACTION_FIELDS and c != RAW_STRUCT]
    raw = [F.struct(*[_text(df, n).alias(n) for n in contract.TRANSACTION_FIELDS]).alias(RAW_STRUCT)] if keep_raw else []
    def stripped_text(n: str) -> Column:
        text = _text(df, n)
        return P.strip_text(text) if null_is_empty else F.when(text.isNotNull(), P.strip_text(text))

    stripped = df.select(
        *[stripped_text(n).alias(_stripped(n)) for n in contract.TRANSACTION_FIELDS],
        *passthrough, *raw,
    )

    typed: dict[str, Column] = {}
    for name in contract.TRANSACTION_FIELDS:
        s = F.col(_stripped(name))
        if name in contract.TEXT_FIELDS:
            typed[name] = s
        elif name in contract.UPPER_CODE_FIELDS:
            typed[name] = F.upper(s)
        elif name in contract.LOWER_CODE_FIELDS:
            typed[name] = F.lower(s)
        elif name in contract.DECIMAL_FIELDS:
            typed[name] = P.parse_decimal(s)
        elif name in contract.INTEGER_FIELDS:
            typed[name] = P.parse_integer(s)
        elif name in contract.FLAG_FIELDS:
            typed[name] = P.parse_flag(s)
        elif name in contract.TIME_FIELDS:
            typed[name] = P.parse_timestamp(s)
        else:
            typed[name] = P.parse_label(s)
    parsed = stripped.select(
        *[typed[n].alias(n) for n in contract.TRANSACTION_FIELDS],
        *[F.col(_stripped(n)) for n in contract.TRANSACTION_FIELDS],
        *passthrough, *[RAW_STRUCT] * bool(keep_raw),
    )

    def failed(name: str) -> Column:
        text = F.col(_stripped(name))
        bad = F.col(name).isNull() & text.isNotNull()
        if name == contract.LABEL_FIELD:
            return bad & ~P.label_is_null(text)
        return bad

    parse_error = F.when(verdict_fence(), F.coalesce(*[F.when(failed(n), F.lit(n)) for n in contract.PARSE_ORDER]))
    return parsed.select(
        *contract.TRANSACTION_FIELDS, *passthrough, parse_error.alias("parse_error"), *[RAW_STRUCT] * bool(keep_raw),
    )


def rule_table() -> list[tuple[str, Column, Column]]:
    """(field, failed, message) for each contract rule, in reporting order.

    A rule that cannot be evaluated (null input) counts as failed, and a
    non-finite number fails its field's rule.
    """
    c = F.col
    fin = P.is_finite

    def fails(ok: Column) -> Column:
        return ~F.coalesce(ok, F.lit(False))

    def vocabulary(field: str, values: tuple[str, ...]) -> tuple[str, Column, Column]:
        return (field, fails(c(field).isin(*values)),
                F.concat(F.lit(f"unsupported {field}: "), F.coalesce(c(field), F.lit(""))))

    return [
        ("transaction_id", fails(c("transaction_id") != ""), F.lit("transaction_id must not be empty")),
        ("customer_id", fails(c("customer_id") != ""), F.lit("customer_id must not be empty")),
        ("amount", fails(fin(c("amount")) & (c("amount") > 0) & (c("amount") <= contract.MAX_AMOUNT)),
         F.lit("amount must be in (0, 1_000_000]")),
        vocabulary("currency", contract.CURRENCIES),
        vocabulary("merchant_category", contract.MERCHANT_CATEGORIES),
        vocabulary("country", contract.COUNTRIES),
        ("device_trust_score",
         fails(fin(c("device_trust_score")) & (c("device_trust_score") >= 0) & (c("device_trust_score") <= 1)),
         F.lit("device_trust_score must be between 0 and 1")),
        ("account_age_days", fails(c("account_age_days") >= 0), F.lit("account_age_days must be non-negative")),
        ("velocity_1h", fails(c("velocity_1h") >= 0), F.lit("velocity_1h must be non-negative")),
        ("distance_km", fails(fin(c("distance_km")) & (c("distance_km") >= 0)),
         F.lit("distance_km must be non-negative")),
        ("chargeback_history", fails(c("chargeback_history") >= 0),
         F.lit("chargeback_history must be non-negative")),
        ("is_fraud", fails(c("is_fraud").isNull() | c("is_fraud").isin(0, 1)),
         F.lit("is_fraud must be 0, 1, or null")),
    ]


def _parse_message() -> Column:
    """Message for a row whose field ``parse_error`` could not be parsed."""
    raw_value = F.coalesce(
        *[F.when(F.col("parse_error") == name, F.col(f"{RAW_STRUCT}.{name}")) for name in contract.PARSE_ORDER],
        F.lit(""),
    )
    return F.format_string("invalid %s: '%s'", F.col("parse_error"), raw_value)


def verdict_fence() -> Column:
    """An always-true condition that stops filters from being copied downwards.

    Catalyst pushes a filter on a derived column (``valid``) through the
    projections below it by substituting their expressions, so the whole
    parse would run twice: once in the filter, once in the projection.
    ``spark_partition_id()`` is non-deterministic, which keeps the filter above
    the projection that computes the verdict; the test itself is always true.
    """
    return F.spark_partition_id() >= 0


def judge(df: DataFrame, *, keep_raw: bool = False) -> DataFrame:
    """Normalize text rows and attach the contract verdict.

    Adds ``reasons`` (``parse: FIELD`` for a parse failure, else the field of
    every failing rule), ``error`` (the parse message, or every failing rule's
    message joined by ``"; "``; null when valid) and ``valid``.
    """
    normalized = normalize(df, keep_raw=True)
    rules = rule_table()
    messages = F.array_compact(F.array(*[F.when(bad, msg) for _, bad, msg in rules]))
    fields = F.array_compact(F.array(*[F.when(bad, F.lit(field)) for field, bad, _ in rules]))
    parse_failed = F.col("parse_error").isNotNull()
    error = F.when(parse_failed, _parse_message()).when(F.size(messages) > 0, F.array_join(messages, "; "))
    judged = normalized.withColumns({
        "reasons": F.when(parse_failed, F.array(F.concat(F.lit("parse: "), F.col("parse_error")))).otherwise(fields),
        "error": F.when(verdict_fence(), error),
    }).withColumn("valid", F.col("error").isNull())
    return judged if keep_raw else judged.drop(RAW_STRUCT)


TYPED_COLUMNS = contract.TRANSACTION_FIELDS


def valid_rows(judged: DataFrame, *, extra: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """The valid rows of a judged table, as typed transactions plus ``extra``."""
    keep = [c for c in extra if c in judged.columns]
    return judged.filter(F.col("valid")).select(*TYPED_COLUMNS, *keep)
