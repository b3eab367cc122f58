"""The scoring-request contract: captured request bodies judged as the service judges them.

A body must be one JSON object with exactly the 13 required transaction
fields (a label or any other key is an error), ids of 1 to 128 characters
after trimming, and then pass the transaction contract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import contract
from riskframe.functions.parsing import object_keys, strip_text
from riskframe.operators import validation
from riskframe.sources.messages import TEXT_SCHEMA, missing_keys, missing_message

MAX_ID_LENGTH = 128


def _id_check(name: str) -> Column:
    length = F.length(strip_text(F.col(f"_fields.{name}")))
    bad = F.col(f"_fields.{name}").isNull() | (length < 1) | (length > MAX_ID_LENGTH)
    return F.when(bad, F.lit(f"{name} must have 1 to {MAX_ID_LENGTH} characters"))


def judge_requests(requests: DataFrame, *, body: str = "body", keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """keep..., accepted, error, and the typed transaction fields of each request.

    Structural errors (not one JSON object; unexpected or missing keys; id
    lengths) come first; contract errors (the first unparseable field, or
    every failing rule) are reported only for structurally sound bodies.
    """
    allowed = F.array(*[F.lit(k) for k in contract.REQUIRED_FIELDS])
    staged = requests.withColumn("_text", F.col(body).cast("string"))
    staged = staged.withColumn("_keys", object_keys(F.col("_text")))
    staged = staged.withColumn("_fields", F.when(F.col("_keys").isNotNull(), F.from_json("_text", TEXT_SCHEMA)))
    extra = F.array_sort(F.array_except(F.coalesce("_keys", F.array()), allowed))
    structural = F.array_compact(F.array(
        F.when(F.size(extra) > 0, F.concat(F.lit("Unexpected fields: "), F.array_join(extra, ", "))),
        missing_message(missing_keys(F.col("_keys"))),
        _id_check("transaction_id"),
        _id_check("customer_id"),
    ))
    shaped = staged.select(
        *keep,
        F.col("_keys").isNull().alias("_not_object"),
        structural.alias("_structural"),
        *[F.col(f"_fields.{n}").alias(n) for n in contract.REQUIRED_FIELDS],
    )
    judged = validation.judge(shaped)
    error = (
        F.when(F.col("_not_object"), F.lit("request body is not one JSON object"))
        .when(F.size("_structural") > 0, F.array_join("_structural", "; "))
        .otherwise(F.col("error"))
    )
    out = judged.withColumn("error", error).withColumn("accepted", F.col("error").isNull())
    return out.select(*keep, "accepted", "error", *contract.TRANSACTION_FIELDS)
