"""What promotions did: which decisions they explain, and how the service fared before and after each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.telemetry import DEFAULT_BUCKETS, bucket_counts, interpolated_quantile
from riskframe.operators.timelines import in_force, in_windows

#: Stored scores have six decimals, so this close to the threshold either decision may follow from the exact score.
ROUNDING = 0.0000005

SCORING_PATH = "/v1/risk-score"


def decision_audit(decisions: DataFrame, promotions: DataFrame, models: DataFrame) -> DataFrame:
    """Each decision with its model's lineage, the champion at that time, and the first thing found wrong.

    finding: 'unregistered' (no such model), 'no_time', 'not_champion',
    'wrong_decision' (the outcome doesn't follow from score and threshold) or
    'ok'.
    """
    known = models.select("model_name", "model_version", "feature_schema_version", "data_sha256").dropDuplicates(["model_name", "model_version"])
    rows = decisions.join(known.withColumn("registered", F.lit(True)), ["model_name", "model_version"], "left")
    rows = in_force(rows, promotions, by="model_name", at="decided_at", since="promoted_at", values=["model_version", "threshold"], name="champion")
    score, threshold = F.col("risk_score"), F.col("champion.threshold")
    follows = F.when(F.abs(score - threshold) <= ROUNDING, F.col("decision").isin("review", "approve")).otherwise(
        F.col("decision") == F.when(score >= threshold, "review").otherwise("approve"))
    finding = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(F.col("decided_at").isNull(), "no_time")
        .when(~F.col("champion.model_version").eqNullSafe(F.col("model_version")), "not_champion")
        .when(F.isnan("risk_score") | ~follows, "wrong_decision")
        .otherwise("ok")
    )
    return rows.select("request_id", "model_name", "model_version", "decided_at", "decision", "feature_schema_version", "data_sha256",
                       F.col("champion.model_version").alias("champion_version"), threshold.alias("threshold"), finding.alias("finding"))


def rollout_check(promotions: DataFrame, predictions: DataFrame, requests: DataFrame, decisions: DataFrame, *, hours: float = 24,
                  bounds: Sequence[float] = DEFAULT_BUCKETS) -> DataFrame:
    """Latency, failures and review share of the previous version before each promotion and of the promoted one after it.

    Windows of promotions less than ``hours`` apart overlap; what lies in two
    counts in both.  Failures are those of the scoring path, whatever the
    version.  Without rows a share or quantile is null.
    """
    seconds = int(hours * 3600)
    order = Window.partitionBy("model_name").orderBy("promoted_at")
    same = F.count(F.lit(1)).over(Window.partitionBy("model_name", "promoted_at"))
    promoted = promotions.select(
        "model_name", "model_version", F.when(same > 1, F.raise_error(F.lit("two promotions share one promoted_at"))).otherwise(F.col("promoted_at")).alias("promoted_at"),
        F.lag("model_version").over(order).alias("previous_version"))
    span = F.expr(f"INTERVAL {seconds} SECONDS")
    sides = promoted.select("model_name", "promoted_at", F.inline(F.array(
        F.struct(F.lit("before").alias("side"), F.col("previous_version").alias("model_version"), (F.col("promoted_at") - span).alias("start"), F.col("promoted_at").alias("end")),
        F.struct(F.lit("after").alias("side"), F.col("model_version"), F.col("promoted_at").alias("start"), (F.col("promoted_at") + span).alias("end")))))
    key, version = ["model_name", "promoted_at", "side"], ["model_name", "model_version"]

    served = in_windows(predictions, sides, at="predicted_at", longest=seconds, by=version).groupBy(*key).agg(
        F.count(F.lit(1)).alias("predictions"), *bucket_counts(bounds)).select(*key, "predictions", interpolated_quantile(0.95, bounds, F.col("predictions")).alias("p95_seconds"))
    reviewed = in_windows(decisions, sides, at="decided_at", longest=seconds, by=version).groupBy(*key).agg(
        F.avg((F.col("decision") == "review").cast("double")).alias("review_share"))
    failed = in_windows(requests.filter(F.col("path") == SCORING_PATH), sides.drop("model_version"), at="logged_at", longest=seconds).groupBy(*key).agg(
        F.avg((F.col("status_code") >= 500).cast("double")).alias("error_share"))

    found = sides.select(*key).join(served, key, "left").join(reviewed, key, "left").join(failed, key, "left").fillna(0, ["predictions"])
    measures = ("predictions", "p95_seconds", "review_share", "error_share")
    columns = [F.max(F.when(F.col("side") == side, F.col(m))).alias(f"{m}_{side}") for m in measures for side in ("before", "after")]
    return promoted.join(found.groupBy("model_name", "promoted_at").agg(*columns), ["model_name", "promoted_at"]).select(
        "model_name", "model_version", "promoted_at", "previous_version", *[f"{m}_{side}" for m in measures for side in ("before", "after")])
