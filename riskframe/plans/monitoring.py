"""Late-label monitoring jobs over stored decisions and stored events.

``as_of`` replaces the wall clock.  When it is not given, it is the end of
the latest UTC day with a stored event, so a replayed table is judged as of
the day it was exported.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import contract
from riskframe.operators import explanations as X
from riskframe.operators import labels as L
from riskframe.operators import rollouts as RO
from riskframe.operators.ranking import rank_auc
from riskframe.sources import storage
from riskframe.sources.tables import read_table, use_utc

UTC = timezone.utc


def data_clock(events: DataFrame) -> datetime:
    """End of the latest UTC day that holds a stored event."""
    latest = events.agg(F.max("event_time").alias("t")).first()["t"]
    if latest is None:
        raise ValueError("no stored events")
    latest = latest.replace(tzinfo=UTC) if latest.tzinfo is None else latest.astimezone(UTC)
    return datetime(latest.year, latest.month, latest.day, tzinfo=UTC) + timedelta(days=1)


def _tables(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return read_table(spark, data_dir, "model_decisions"), read_table(spark, data_dir, "transaction_events")


def pairs(spark: SparkSession, data_dir: str, as_of: datetime | None = None, window_days: int = 7) -> DataFrame:
    decisions, events = _tables(spark, data_dir)
    as_of = as_of or data_clock(events)
    return L.decisions_with_labels(decisions, events, as_of=as_of, window_days=window_days)


def decisions_with_labels(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                          window_days: int = 7) -> DataFrame:
    """Decisions paired with labelled events of the last ``window_days`` days."""
    return pairs(spark, data_dir, as_of, window_days)


def delayed_label_monitor(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per model version: labelled decisions, review hit rate, observed fraud rate."""
    return L.delayed_label_monitor(pairs(spark, data_dir, as_of))


def classification_metrics(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                           threshold: float = contract.DEFAULT_THRESHOLD) -> DataFrame:
    """Confusion counts and metrics of stored scores against late labels."""
    return L.classification_metrics(pairs(spark, data_dir, as_of), threshold=threshold)


def roc_auc(spark: SparkSession, data_dir: str, as_of: datetime | None = None, ties: str = "ordinal") -> DataFrame:
    """Rank-sum AUC of stored scores against late labels (ties by transaction, then request)."""
    binary = L.binary_pairs(pairs(spark, data_dir, as_of))
    out = rank_auc(binary, score="risk_score", label="label", ties=ties)
    return out.select("pairs", F.coalesce("positives", F.lit(0)).alias("positives"),
                      F.coalesce("negatives", F.lit(0)).alias("negatives"), "roc_auc")


def metrics_by_version(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Live confusion counts, precision, recall, F1 and AUC per model version."""
    return L.metrics_by_version(pairs(spark, data_dir, as_of))


def performance_drift(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Live AUC and recall per version against the metrics recorded at training."""
    models = read_table(spark, data_dir, "risk_models")
    return L.performance_drift(pairs(spark, data_dir, as_of), models)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled share of stored events and of decisions per event date."""
    decisions, events = _tables(spark, data_dir)
    return L.label_coverage(events, decisions)


SWEEP_THRESHOLDS = tuple(round(0.05 * i, 2) for i in range(1, 20))


def threshold_sweep(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Live precision, recall and F1 of each version at thresholds 0.05 to 0.95, to choose a promotion threshold."""
    return L.threshold_sweep(pairs(spark, data_dir, as_of), SWEEP_THRESHOLDS).orderBy("model_version", "threshold")


def score_drift(spark: SparkSession, data_dir: str, reference: tuple | None = None, current: tuple | None = None,
                warn: float = contract.PSI_WARNING, critical: float = contract.PSI_CRITICAL) -> DataFrame:
    """PSI of each model version's risk-score distribution between two windows of decision time.

    Windows default to those of the drift monitor.  A version without
    decisions in either window gives no row.
    """
    from riskframe.operators import drift as D
    from riskframe.plans.drift import CURRENT_WINDOW, REFERENCE_WINDOW

    reference = reference or REFERENCE_WINDOW
    current = current or CURRENT_WINDOW
    use_utc(spark)
    decisions = read_table(spark, data_dir, "model_decisions")
    t = F.col("decided_at")
    window = (F.when((t >= F.lit(reference[0])) & (t < F.lit(reference[1])), F.lit(D.REFERENCE))
              .when((t >= F.lit(current[0])) & (t < F.lit(current[1])), F.lit(D.CURRENT)))
    rows = decisions.where(((t >= F.lit(reference[0])) & (t < F.lit(reference[1]))) | ((t >= F.lit(current[0])) & (t < F.lit(current[1])))).select(
        "model_version", "decided_at", F.array(F.col("risk_score")).alias("features"))
    out = D.drift_between(rows, window, by=("model_version",), names=("risk_score",), warn=warn, critical=critical)
    return out.select("model_version", "psi", "status", "reference_rows", "current_rows")


def decision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored decision with its model's lineage, the champion at that time and what is wrong with it."""
    use_utc(spark)
    return RO.decision_audit(*(read_table(spark, data_dir, t) for t in ("model_decisions", "model_promotions", "risk_models")))


def rollout_check(spark: SparkSession, data_dir: str, hours: float = 24) -> DataFrame:
    """How latency, failures and review share changed with each promotion."""
    use_utc(spark)
    tables = ("model_promotions", "prediction_log", "request_log", "model_decisions")
    return RO.rollout_check(*(read_table(spark, data_dir, t) for t in tables), hours=hours)


def label_delay(spark: SparkSession, data_dir: str, as_of: datetime, max_days: int = 14) -> DataFrame:
    """The share of decided transactions that had a label within each number of days."""
    use_utc(spark)
    return L.label_delay(read_table(spark, data_dir, "model_decisions"), read_table(spark, data_dir, "label_notices"), as_of=as_of, max_days=max_days)


def apply_labels(spark: SparkSession, data_dir: str, as_of: datetime, output: str | None = None, earlier: str | None = None) -> DataFrame:
    """Rewrite the stored events with the labels noticed by ``as_of``; return them.

    The new folder ``output`` gets the events and every notice by outcome:
    'applied', 'rejected' (its label is not 0 or 1) or 'waiting' (its
    transaction is not stored, or it came after ``as_of``).  ``earlier`` names
    the output of an earlier run, whose waiting notices count as well.
    """
    use_utc(spark)
    events, notices = read_table(spark, data_dir, "transaction_events"), read_table(spark, data_dir, "label_notices")
    if earlier:
        waited = spark.read.schema(notices.withColumn("outcome", F.lit("")).schema).parquet(f"{earlier}/notices")
        notices = notices.unionByName(waited.filter("outcome = 'waiting'").drop("outcome")).dropDuplicates(["notice_id"])
    folder = output or storage.run_folder(spark, "apply_labels")
    usable = F.coalesce(F.col("label").isin(0, 1), F.lit(False))
    stored = events.select("transaction_id", F.lit(True).alias("stored")).distinct()
    outcome = F.when(~usable, "rejected").when(F.col("stored").isNull() | (F.col("received_at") > F.lit(as_of)), "waiting").otherwise("applied")
    notices.join(stored, "transaction_id", "left").withColumn("outcome", outcome).drop("stored").write.partitionBy("outcome").parquet(f"{folder}/notices")
    L.with_labels(events, notices.filter(usable), as_of=as_of).write.parquet(f"{folder}/transaction_events")
    return spark.read.schema(events.schema).parquet(f"{folder}/transaction_events")


def drift_by_version(spark: SparkSession, data_dir: str, warn: float = contract.PSI_WARNING, critical: float = contract.PSI_CRITICAL) -> DataFrame:
    """PSI of each model version's risk scores between its training and its live decisions.

    A version without rows on one side has no PSI and no status.
    """
    from riskframe.operators import drift as D

    use_utc(spark)
    version = ["model_name", "model_version"]
    rows = [read_table(spark, data_dir, table).select(*version, F.array("risk_score").alias("features"), F.lit(side).alias("side"))
            for table, side in (("training_scores", D.REFERENCE), ("model_decisions", D.CURRENT))]
    both = rows[0].unionByName(rows[1])
    drift = D.drift_between(both, F.col("side"), by=version, names=("risk_score",), warn=warn, critical=critical)
    counts = both.groupBy(*version).agg(F.count_if(F.col("side") == D.REFERENCE).alias("training_rows"), F.count_if(F.col("side") == D.CURRENT).alias("live_rows"))
    return counts.join(drift.select(*version, "psi", "status"), version, "left")


def model_feature_importance(spark: SparkSession, data_dir: str, as_of: datetime | None = None, window_days: int = 7) -> DataFrame:
    """How far each feature has moved since training, and what that does to each version's scores: the reasons behind a performance alert."""
    decisions, events = _tables(spark, data_dir)
    recent = L.recently_labelled(events, as_of=as_of or data_clock(events), window_days=window_days)
    return X.feature_importance(decisions, recent, read_table(spark, data_dir, "risk_models"))


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three transaction fields that raised the score of each review decision most."""
    return X.reason_codes(*_tables(spark, data_dir), read_table(spark, data_dir, "risk_models"))
