"""What was known of a customer at the moment of each transaction.

Counting over the time before each row asks for a window over the customer's
whole history, which for a busy customer is more than one task can hold.
Here a transaction instead adds one to the count when it begins to matter and
takes it off when it ends to, and ``running_before`` sums these changes over
slices of the global order, so that a customer may span any number of tasks.
Only ids and times take part in this; the events get their counts at the end.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ranking import running_before
from riskframe.sources import storage

KEY = ("customer_token", "transaction_id")


def known_fraud(notices: DataFrame) -> DataFrame:
    """``transaction_id, since, until``: the spans (since, until] in which the last label received was fraud; the open end is null.

    At equal times the notice with the higher id is the last.
    """
    at = F.unix_micros("received_at")
    order = Window.partitionBy("transaction_id").orderBy("received_at", "notice_id")
    spans = notices.select("transaction_id", "label", at.alias("since"), F.lead(at).over(order).alias("until"))
    return spans.filter((F.col("label") == 1) & (F.col("until").isNull() | (F.col("since") < F.col("until")))).drop("label")


def customer_history(events: DataFrame, notices: DataFrame, *, span: timedelta = timedelta(hours=1)) -> DataFrame:
    """Add ``velocity_computed`` and ``chargebacks_computed`` to each event.

    velocity_computed counts the customer's other transactions in the
    ``span`` before the event; chargebacks_computed those at any earlier time
    whose latest label by then was fraud.  A transaction counts once however
    often it is stored or noted, and nothing at or after the event counts.
    """
    length = int(span.total_seconds() * 1_000_000)
    transaction = Window.partitionBy(*KEY)
    times = transaction.orderBy("_at")
    stored = events.select(*KEY, F.unix_micros("event_time").alias("_at")).distinct().withColumns({
        "_earlier": F.lag("_at").over(times), "_later": F.lead("_at").over(times), "_first": F.min("_at").over(transaction)})
    stored = storage.stored(stored, "customer_history")
    fraud = stored.filter(F.col("_at") == F.col("_first")).join(known_fraud(notices), "transaction_id").select(
        *KEY, F.greatest("since", "_first").alias("since"), "until").filter(F.col("until").isNull() | (F.col("since") < F.col("until")))

    # A transaction stored at several times is itself no other one: take off what it adds to its own later rows.
    again = stored.filter(F.col("_at") > F.col("_first")).select(*KEY, "_at").join(fraud, list(KEY))
    again = again.filter((F.col("since") < F.col("_at")) & (F.col("until").isNull() | (F.col("_at") <= F.col("until"))))
    rows = stored.join(again.select(*KEY, "_at", F.lit(1).alias("_own_fraud")).distinct(), [*KEY, "_at"], "left").withColumn(
        "_own_recent", F.coalesce((F.col("_at") - F.col("_earlier") <= length).cast("int"), F.lit(0)))

    def change(df: DataFrame, at: Column, recent: int, known: int) -> DataFrame:
        return df.select("customer_token", at.alias("_at"), F.lit(recent).alias("_recent"), F.lit(known).alias("_known"))

    leaves = F.least(F.col("_at") + length, F.col("_later"))
    changes = change(stored, F.col("_at"), 1, 0).unionByName(change(stored, leaves, -1, 0)).unionByName(
        change(fraud, F.col("since"), 0, 1)).unionByName(change(fraud.filter(F.col("until").isNotNull()), F.col("until"), 0, -1))
    changes = changes.groupBy("customer_token", "_at").agg(F.sum("_recent").alias("_recent"), F.sum("_known").alias("_known"))

    # At equal times events come first, as changes count only for what is later.
    none = F.lit(0).cast("long")
    points = rows.select(*KEY, "_at", "_own_recent", "_own_fraud", F.lit(True).alias("_event"), none.alias("_recent"), none.alias("_known"))
    summed = running_before(points.unionByName(changes, allowMissingColumns=True), by=["customer_token"],
                            order=["_at", F.col("_event").isNull()], values={"_recent": F.col("_recent"), "_known": F.col("_known")})
    counts = summed.filter("_event").select(
        F.col("customer_token").alias("_customer"), F.col("transaction_id").alias("_transaction"), "_at",
        (F.col("_recent_before") - F.col("_own_recent")).alias("velocity_computed"),
        (F.col("_known_before") - F.coalesce("_own_fraud", F.lit(0))).alias("chargebacks_computed"))
    same = (F.col("customer_token") == F.col("_customer")) & F.col("transaction_id").eqNullSafe(F.col("_transaction")) & (
        F.unix_micros("event_time").eqNullSafe(F.col("_at")))
    return events.join(counts, same).select(*events.columns, "velocity_computed", "chargebacks_computed")


def velocity_check(events: DataFrame, notices: DataFrame) -> DataFrame:
    """Each distinct event's landed velocity and chargeback history against those recomputed from what is stored."""
    return customer_history(events.distinct(), notices).select(
        "transaction_id", "customer_token", "event_time",
        "velocity_1h", "velocity_computed", (F.col("velocity_1h") == F.col("velocity_computed")).alias("velocity_matches"),
        "chargeback_history", "chargebacks_computed", (F.col("chargeback_history") == F.col("chargebacks_computed")).alias("chargebacks_match"))
