"""Scoring and registry jobs: score, decide, gate, champion history, checksums,
champion scoring and backtests of every registered version."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import contract
from riskframe.functions import scoring as S
from riskframe.operators import registry as R
from riskframe.operators import replay
from riskframe.operators import storage as ST
from riskframe.operators.features import stored_features
from riskframe.operators.labels import confusion
from riskframe.operators.ranking import rank_auc
from riskframe.sources import storage
from riskframe.sources.tables import append_table, read_table, table_path, use_utc


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_models")


def default_version(models: DataFrame) -> str:
    """The most recently registered version."""
    row = models.agg(F.max_by("model_version", "registered_at").alias("v")).first()
    if row is None or row["v"] is None:
        raise ValueError("the registry is empty")
    return row["v"]


def score_rows(rows: DataFrame, model: R.Model) -> DataFrame:
    """Add ``score`` to feature rows with the model's coefficients as literals."""
    return rows.withColumn("score", S.risk_score(F.col("features"), model.weights, model.mean, model.scale, model.bias))


def score_transactions(spark: SparkSession, data_dir: str, model_version: str | None = None) -> DataFrame:
    """Score the feature rows of stored events (distinct rows that keep the stored checks) with one version."""
    use_utc(spark)
    models = _models(spark, data_dir)
    model = R.load_model(models, model_version or default_version(models))
    events = read_table(spark, data_dir, "transaction_events")
    rows = stored_features(ST.stored_events(events))
    return score_rows(rows, model).select("transaction_id", F.lit(model.model_version).alias("model_version"), "score")


def decide_rows(scored: DataFrame, model: R.Model, threshold: float, run_id: str) -> DataFrame:
    """Decision, rounded score, model identity and a request id per scored row.

    The request id is derived from the run, the version and the ``row_key``
    column, which tells the rows apart by their content.  So it is the same
    when the same rows are decided again in the same run, in any order.
    """
    return scored.select(
        "transaction_id",
        F.round("score", 6).alias("risk_score"),
        S.decision(F.col("score"), threshold).alias("decision"),
        F.lit(model.model_name).alias("model_name"),
        F.lit(model.model_version).alias("model_version"),
        S.uuid_from(F.lit(run_id), F.col("transaction_id"), F.lit(model.model_version), F.col("row_key")).alias("request_id"),
    )


def decidable_rows(events: DataFrame) -> DataFrame:
    """Feature rows of the distinct stored events that keep the stored checks, with the ``row_key`` that decisions need."""
    rows = ST.stored_events(events)
    return stored_features(rows.withColumn("row_key", ST.row_digest(rows)), keep=("row_key",))


def decide(spark: SparkSession, data_dir: str, model_version: str | None = None,
           threshold: float = contract.DEFAULT_THRESHOLD, run_id: str = "decide") -> DataFrame:
    """Approve or review each stored event at ``threshold`` with one registered version."""
    use_utc(spark)
    models = _models(spark, data_dir)
    model = R.load_model(models, model_version or default_version(models))
    scored = score_rows(decidable_rows(read_table(spark, data_dir, "transaction_events")), model)
    return decide_rows(scored, model, threshold, run_id)


def quality_gate(spark: SparkSession, data_dir: str, minimum_roc_auc: float = contract.MINIMUM_ROC_AUC,
                 minimum_recall: float = contract.MINIMUM_RECALL) -> DataFrame:
    """Pass or fail each registered candidate on its recorded AUC and recall."""
    return R.quality_gate(_models(spark, data_dir), minimum_roc_auc=minimum_roc_auc, minimum_recall=minimum_recall)


def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion version and threshold per time interval, with rollbacks marked."""
    use_utc(spark)
    return R.champion_history(read_table(spark, data_dir, "model_promotions"), _models(spark, data_dir))


def checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered artifact against its recorded SHA-256."""
    return R.checksum_audit(_models(spark, data_dir), read_table(spark, data_dir, "artifact_files"))


def load_champion(spark: SparkSession, data_dir: str, as_of: datetime) -> tuple[R.Model, float]:
    """The champion at ``as_of`` with its threshold, after verifying its artifact checksum."""
    models = _models(spark, data_dir)
    name, version, threshold = R.champion_at(read_table(spark, data_dir, "model_promotions"), as_of)
    R.verify_artifact(models, read_table(spark, data_dir, "artifact_files"), name, version)
    return R.load_model(models, version, name), threshold


def promotions_made(spark: SparkSession, registry: str) -> int:
    """How many promotions the registry holds; the next one takes this number."""
    if not storage.file_names(spark, table_path(registry, "model_promotions")):
        return 0
    return read_table(spark, registry, "model_promotions").count()


def add_promotion(promotion: DataFrame, registry: str, number: int) -> None:
    """Add the registry's promotion ``number``; ``storage.AlreadyPublished`` if another run has added one under that number."""
    storage.publish(promotion, table_path(registry, "model_promotions"), f"promotion-{number:08d}.parquet")


def _promotion(spark: SparkSession, name: str, version: str, threshold: float, at: datetime) -> DataFrame:
    return spark.createDataFrame([(name, version, float(threshold), at)], "model_name string, model_version string, threshold double, promoted_at timestamp")


def promote(spark: SparkSession, registry: str, model_version: str, threshold: float = contract.DEFAULT_THRESHOLD,
            promoted_at: datetime | None = None) -> DataFrame:
    """Make a registered version the champion from ``promoted_at`` (default: now) on.

    Promoting an older version again is a rollback.  The version's artifact
    must match its recorded checksum.  If another run promotes meanwhile, this
    one fails.  Returns the appended promotion.
    """
    number = promotions_made(spark, registry)
    models = _models(spark, registry)
    model = R.load_model(models, model_version)
    R.verify_artifact(models, read_table(spark, registry, "artifact_files"), model.model_name, model_version)
    promotion = _promotion(spark, model.model_name, model_version, threshold, promoted_at or datetime.now(timezone.utc))
    add_promotion(promotion, registry, number)
    return promotion


def rollback_champion(spark: SparkSession, data_dir: str, as_of: datetime, model_version: str | None = None, threshold: float | None = None, *,
                      registry: str | None = None) -> DataFrame:
    """Replace the champion at ``as_of`` by the last healthy version, or by the one given, and record the incident.

    The promotion is added to ``registry``, from which all registry tables are
    then read.  By default those of ``data_dir`` are read and left as they are: the
    promotions are copied to a new run folder first.  Nothing is written unless
    the restored version loads and its artifact matches.  If another run
    promotes meanwhile, this one fails and records nothing.
    """
    use_utc(spark)
    source = registry or data_dir
    promotions, models, files = (read_table(spark, source, t) for t in ("model_promotions", "risk_models", "artifact_files"))
    number = promotions.count()
    name, current, status, restored, threshold = R.rollback_target(promotions, models, files, as_of=as_of, model_version=model_version, threshold=threshold)
    R.verify_artifact(models, files, name, restored)
    R.load_model(models, restored, name)
    if registry is None:
        registry = storage.run_folder(spark, "rollback_champion")
        append_table(promotions, registry, "model_promotions")
    add_promotion(_promotion(spark, name, restored, threshold, as_of), registry, number)
    lineage = models.filter((F.col("model_name") == name) & (F.col("model_version") == restored)).select("data_sha256").limit(1)
    incident = lineage.select(
        F.lit(name).alias("model_name"), F.lit(current).alias("from_version"), F.lit(restored).alias("to_version"), F.lit(threshold).alias("threshold"),
        F.lit(as_of).cast("timestamp").alias("promoted_at"), "data_sha256", F.lit(status).cast("string").alias("from_status"))
    append_table(incident, registry, "incidents")
    return incident


def score_with_champion(spark: SparkSession, data_dir: str, as_of: datetime, run_id: str | None = None, *,
                        registry: str | None = None, output: str | None = None) -> DataFrame:
    """Score each distinct stored event that keeps the stored checks with the champion at ``as_of``.

    The decisions go to the run's own part of a decisions table in ``output``
    (by default a new run folder; the stored decision schema, decided_at =
    as_of) and are returned.  A run repeated under its ``run_id``, by default one
    for each ``as_of``, adds nothing.  The number of rows skipped for breaking a stored check is
    written next to them.  ``registry`` is the folder of the model registry,
    by default that of the data.
    """
    use_utc(spark)
    run_id = run_id or f"champion-{as_of:%Y%m%dT%H%M%S}"
    folder = output or storage.run_folder(spark, "score_with_champion")
    part = f"{folder}/decisions/run={run_id}"
    if not storage.file_names(spark, part):
        events = read_table(spark, data_dir, "transaction_events")
        model, threshold = load_champion(spark, registry or data_dir, as_of)
        decided = decide_rows(score_rows(decidable_rows(events), model), model, threshold, run_id).withColumn("threshold", F.lit(threshold))
        decided.withColumn("decided_at", F.lit(as_of).cast("timestamp")).write.mode("append").parquet(part)
        skipped = events.filter(~ST.keeps_event_checks()).count()
        spark.createDataFrame([(model.model_version, threshold, skipped)],
                              "model_version string, threshold double, skipped_rows bigint").write.mode("append").json(f"{folder}/summary/run={run_id}")
    return spark.read.parquet(part).select("transaction_id", "model_name", "model_version", "risk_score", "decision", "threshold", "request_id")


def version_backtest(spark: SparkSession, data_dir: str, start: datetime | None = None,
                     end: datetime | None = None, versions: Sequence[str] | None = None) -> DataFrame:
    """Score labelled stored events with registered versions and compare them.

    ``versions`` names those to compare, by default all.  As each adds to the
    work for every event, name a few once the registry is long.  Every version's score is one literal expression, so all versions are
    scored in a single pass over the events; the rows are then stacked by
    version for the per-version AUC and confusion counts.
    """
    use_utc(spark)
    models_df = _models(spark, data_dir)
    if versions is not None:
        models_df = models_df.filter(F.col("model_version").isin(list(versions)))
    models = [R.model_from_row(r) for r in models_df.dropDuplicates(["model_name", "model_version"]).collect()]
    promos = read_table(spark, data_dir, "model_promotions")
    thresholds = {r["model_version"]: float(r["t"]) for r in promos.groupBy("model_version").agg(
        F.max_by("threshold", "promoted_at").alias("t")).collect()}
    events = ST.stored_events(read_table(spark, data_dir, "transaction_events")).filter(F.col("label").isin(0, 1))
    if start is not None:
        events = events.filter(F.col("event_time") >= F.lit(start))
    if end is not None:
        events = events.filter(F.col("event_time") < F.lit(end))
    rows = stored_features(events)
    scored = rows.select("transaction_id", "label", F.inline(F.array(*[
        F.struct(
            F.lit(m.model_version).alias("model_version"),
            F.lit(thresholds.get(m.model_version, contract.DEFAULT_THRESHOLD)).alias("threshold"),
            S.risk_score(F.col("features"), m.weights, m.mean, m.scale, m.bias).alias("score"),
        ) for m in models
    ])))
    auc = rank_auc(scored, score="score", label="label", tie_order=("transaction_id",), by=("model_version",))
    counts = confusion(scored, F.col("score") >= F.col("threshold"), by=("model_version", "threshold"))
    out = counts.join(auc.select("model_version", "roc_auc"), "model_version", "left")
    return out.select(
        "model_version", "threshold", F.col("pairs").alias("rows"), F.coalesce("roc_auc", F.lit(0.5)).alias("roc_auc"),
        "recall", "precision",
        ((F.coalesce("roc_auc", F.lit(0.5)) >= contract.MINIMUM_ROC_AUC) & (F.col("recall") >= contract.MINIMUM_RECALL))
        .alias("passes_gate"),
    )


def decision_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where stored risk scores differ from those recomputed from the stored event and model, by version and day."""
    use_utc(spark)
    return replay.decision_replay(*(read_table(spark, data_dir, t) for t in ("model_decisions", "transaction_events", "risk_models")))


def score_missed_transactions(spark: SparkSession, data_dir: str, output: str | None = None, decided_at: datetime | None = None) -> DataFrame:
    """Score the stored events that never got a decision, each with the champion at its time; return what became of them.

    The new decisions are appended to a decisions table in ``output``, by
    default a new run folder.  A later run with the same folder counts them as
    made and returns only what is still missing.
    """
    use_utc(spark)
    tables = {t: read_table(spark, data_dir, t) for t in ("transaction_events", "model_decisions", "model_promotions", "risk_models", "artifact_files")}
    folder = output or storage.run_folder(spark, "score_missed_transactions")
    decisions = tables["model_decisions"]
    if storage.file_names(spark, f"{folder}/decisions"):
        decisions = decisions.unionByName(spark.read.schema(decisions.schema).parquet(f"{folder}/decisions"))
    found = replay.missed_transactions(*(decisions if t == "model_decisions" else df for t, df in tables.items()))
    found = storage.stored(found, "missed_transactions")
    made = found.filter("status = 'scored'").select(
        S.uuid_from(F.lit("missed"), F.col("model_version"), F.col("row_key")).alias("request_id"), "transaction_id", "model_name", "model_version", "risk_score", "decision",
        F.lit(decided_at or datetime.now(timezone.utc)).cast("timestamp").alias("decided_at"))
    made.write.mode("append").parquet(f"{folder}/decisions")
    return found.drop("row_key")
