"""Training jobs on labelled landed transactions: split, fits and train-and-register.

The training matrix is written once to the run folder and read back, which
cuts the validation lineage before the iterative fits and lets a lost
executor recompute from stored rows instead of from the landed text.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import contract
from riskframe.functions import scoring as S
from riskframe.operators import features as FO
from riskframe.operators import labels as L
from riskframe.operators import registry as R
from riskframe.operators import storage as ST
from riskframe.operators import training as TR
from riskframe.operators import validation
from riskframe.operators.features import stored_features
from riskframe.plans import drift, monitoring
from riskframe.plans.models import decidable_rows, decide_rows, score_rows
from riskframe.plans.models import promote as promote_version
from riskframe.plans.validation import judged, split_and_quarantine
from riskframe.sources import storage
from riskframe.sources.tables import append_table, read_table, use_utc

IDENTITY = ("transaction_id", "source_file", "line_no")


class QualityGateError(RuntimeError):
    """A candidate model failed the promotion gate."""


def labelled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of valid, labelled landed transactions, with their identity.

    Invalid and unlabelled rows are left out.  The matrix is written to the
    run folder and read back.
    """
    valid = validation.valid_rows(judged(spark, data_dir)).filter(F.col("is_fraud").isNotNull())
    return storage.stored(FO.feature_matrix(valid, keep=("source_file", "line_no")), "training_matrix")


def split_matrix(spark: SparkSession, data_dir: str, seed: int = contract.SPLIT_SEED,
                 test_ratio: float = contract.TEST_RATIO) -> DataFrame:
    matrix = labelled_matrix(spark, data_dir)
    return storage.stored(TR.train_test_split(matrix, seed=seed, test_ratio=test_ratio), "training_split")


def train_test_split(spark: SparkSession, data_dir: str, seed: int = contract.SPLIT_SEED,
                     test_ratio: float = contract.TEST_RATIO) -> DataFrame:
    """Seeded split of labelled feature rows into train and test sets of exact sizes."""
    TR.check_test_ratio(test_ratio)
    return split_matrix(spark, data_dir, seed, test_ratio).select(*IDENTITY, "split")


def _coefficients(spark: SparkSession, names, weights, bias, mean=None, scale=None) -> DataFrame:
    rows = []
    for j, name in enumerate(names):
        row = [name, j + 1, float(weights[j])]
        if mean is not None:
            row += [float(mean[j]), float(scale[j])]
        rows.append(tuple(row + [float(bias)]))
    schema = "feature string, position int, weight double"
    schema += ", mean double, scale double" if mean is not None else ""
    return spark.createDataFrame(rows, schema + ", bias double")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic model on the training rows: weight, mean and scale per feature, and the bias."""
    split = split_matrix(spark, data_dir)
    fit = TR.fit_logistic(split.filter(F.col("split") == "train"))
    return _coefficients(spark, fit.names, fit.weights, fit.bias, fit.mean, fit.scale)


def fit_balanced_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced logistic model on raw features: weight per feature and the bias."""
    split = split_matrix(spark, data_dir)
    weights, bias = TR.fit_balanced_logistic(split.filter(F.col("split") == "train"))
    return _coefficients(spark, contract.FEATURE_NAMES, weights, bias)


def _scored_test(split: DataFrame, scored: DataFrame) -> DataFrame:
    return scored.select(*IDENTITY, "label", F.col("score").cast("double"))


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees fitted on the training rows; the test rows scored."""
    split = split_matrix(spark, data_dir)
    model = TR.fit_boosted_trees(split.filter(F.col("split") == "train"))
    test = split.filter(F.col("split") == "test")
    return _scored_test(split, model.scored(test.select(*IDENTITY, "label", "features")))


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network 26-32-2 fitted on the standardized training rows; the test rows scored."""
    split = split_matrix(spark, data_dir)
    model, std = TR.fit_mlp(split.filter(F.col("split") == "train"))
    test = split.filter(F.col("split") == "test")
    return _scored_test(split, TR.positive_probability(model, test, std.column(F.col("features"))))


def record_model(spark: SparkSession, registry: str, fit: TR.LogisticFit, metrics: dict, *, model_name: str, version: str, registered_at: datetime,
                 training_rows: int, data_sha256: str) -> None:
    """Append a fitted model's artifact and its registry row, with metrics, lineage and checksum."""
    model = R.Model(model_name, version, list(map(float, fit.weights)), list(map(float, fit.mean)), list(map(float, fit.scale)), float(fit.bias))
    content = R.artifact_content(model, contract.FEATURE_SCHEMA_VERSION, contract.FEATURE_NAMES)
    path = f"artifacts/{model_name}/{version}.json"
    artifact = spark.createDataFrame([(path, registered_at, len(content), content)], "path string, modification_time timestamp, length bigint, content binary")
    append_table(artifact, registry, "artifact_files")
    row = spark.createDataFrame([(
        model_name, version, registered_at, contract.FEATURE_SCHEMA_VERSION, training_rows, data_sha256, {k: float(v) for k, v in metrics.items()},
        model.weights, model.mean, model.scale, model.bias, path, hashlib.sha256(content).hexdigest(),
    )], "model_name string, model_version string, registered_at timestamp, feature_schema_version string, "
       "training_rows bigint, data_sha256 string, metrics map<string,double>, weights array<double>, "
       "mean array<double>, scale array<double>, bias double, artifact_path string, artifact_sha256 string")
    append_table(row, registry, "risk_models")


def train_and_register(spark: SparkSession, data_dir: str, registry: str | None = None, *,
                       model_name: str = contract.MODEL_NAME, promote: bool = True, strict: bool = False,
                       threshold: float = contract.DEFAULT_THRESHOLD, seed: int = contract.SPLIT_SEED,
                       test_ratio: float = contract.TEST_RATIO, drift_status: str | None = None,
                       minimum_roc_auc: float = contract.MINIMUM_ROC_AUC,
                       minimum_recall: float = contract.MINIMUM_RECALL) -> DataFrame:
    """Train, evaluate, record and gate a candidate; promote it when it passes.

    Invalid and unlabelled landed rows go to ``<registry>/quarantine/<version>``
    with their error; ``strict`` then aborts if there are any.  ``registry`` is
    a folder of tables that the scoring jobs can load from, by default a new
    run folder.  The model's artifact and its row (coefficients, statistics,
    metrics, lineage, checksum) are appended to ``artifact_files`` and
    ``risk_models`` before the gate.  The model is promoted only when the gate
    passes and no critical drift is reported.  A failed gate fails the run
    after the model is recorded.
    """
    TR.check_test_ratio(test_ratio)
    registry = registry or storage.run_folder(spark, "registry")
    now = datetime.now(timezone.utc)
    version = now.strftime("%Y%m%d%H%M%S%f")
    valid, folder = split_and_quarantine(spark, data_dir, require_labels=True, output=f"{registry}/quarantine/{version}")
    if strict:
        bad = spark.read.parquet(f"{folder}/rows").filter(F.col("outcome") == "rejected").count()
        if bad:
            raise ValueError(f"{bad} landed rows are invalid or unlabelled")
    matrix = FO.feature_matrix(valid, keep=("source_file", "line_no"))
    split = storage.stored(TR.train_test_split(matrix, seed=seed, test_ratio=test_ratio), "training_split")
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    fit = TR.fit_logistic(train)
    scored = test.withColumn("risk_score", S.risk_score(F.col("features"), fit.weights, fit.mean, fit.scale, fit.bias))
    metrics = L.classification_metrics(scored, threshold=threshold, tie_order=IDENTITY).first().asDict()
    counts = split.groupBy("split").count().collect()
    sizes = {r["split"]: r["count"] for r in counts}
    fingerprint = ST.dataset_fingerprint(read_table(spark, data_dir, "raw_transactions")).first()["fingerprint"]
    passed = metrics["roc_auc"] >= minimum_roc_auc and metrics["recall"] >= minimum_recall
    record_model(spark, registry, fit, metrics, model_name=model_name, version=version, registered_at=now, training_rows=sizes.get("train", 0), data_sha256=fingerprint)
    blocked = drift_status == "critical"
    promoted = bool(promote and passed and not blocked)
    if promoted:
        promote_version(spark, registry, version, threshold)
    if promote and not passed:
        gate = R.gate_columns(spark.createDataFrame([(metrics["roc_auc"], metrics["recall"])], "roc_auc double, recall double"),
                              minimum_roc_auc=minimum_roc_auc, minimum_recall=minimum_recall)
        raise QualityGateError(gate.first()["message"])
    return spark.createDataFrame([(
        model_name, version, contract.FEATURE_SCHEMA_VERSION, sizes.get("train", 0), sizes.get("test", 0),
        fingerprint, metrics["roc_auc"], metrics["recall"], metrics["precision"], metrics["accuracy"], metrics["f1"],
        passed, promoted,
    )], "model_name string, model_version string, feature_schema_version string, training_rows bigint, "
        "test_rows bigint, data_sha256 string, roc_auc double, recall double, precision double, accuracy double, "
        "f1 double, passed boolean, promoted boolean")


def retrain_trigger(spark: SparkSession, data_dir: str, as_of: datetime) -> str:
    """Why a model should be retrained at ``as_of``: 'drift' of the features, 'performance' of the champion, or only the 'schedule'."""
    if drift.drift_report(spark, data_dir).first()["overall_status"] == "critical":
        return "drift"
    _, champion, _ = R.champion_at(read_table(spark, data_dir, "model_promotions"), as_of)
    live = monitoring.performance_drift(spark, data_dir, as_of).filter((F.col("model_version") == champion) & (F.col("status") == "critical"))
    return "performance" if live.first() else "schedule"


def retrain_cycle(spark: SparkSession, data_dir: str, as_of: datetime, registry: str | None = None, *, model_name: str = contract.MODEL_NAME,
                  threshold: float = contract.DEFAULT_THRESHOLD, seed: int = contract.SPLIT_SEED, test_ratio: float = contract.TEST_RATIO) -> DataFrame:
    """Retrain on the events stored before ``as_of``, gate the new version, and score the events still unlabelled with it.

    The version is recorded in ``registry``, by default a new run folder,
    before the gate, and promoted if it passes and the features haven't drifted
    critically.  Either way it is then loaded from there, with its checksum
    verified, and its decisions are written next to it.
    """
    registry = registry or storage.run_folder(spark, "registry")
    use_utc(spark)
    trigger = retrain_trigger(spark, data_dir, as_of)
    events = read_table(spark, data_dir, "transaction_events").filter(F.col("event_time") < F.lit(as_of))
    rows = storage.stored(decidable_rows(events), "retraining_rows")
    labelled = rows.filter(F.col("label").isNotNull())
    split = storage.stored(TR.train_test_split(labelled, seed=seed, test_ratio=test_ratio, identity=("transaction_id", "row_key")), "retraining_split")
    train, test = (split.filter(F.col("split") == side) for side in ("train", "test"))
    fit = TR.fit_logistic(train)
    scored = test.withColumn("risk_score", S.risk_score(F.col("features"), fit.weights, fit.mean, fit.scale, fit.bias))
    metrics = L.classification_metrics(scored, threshold=threshold, tie_order=("transaction_id", "row_key")).first().asDict()
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    now = datetime.now(timezone.utc)
    version = now.strftime("%Y%m%d%H%M%S%f")
    record_model(spark, registry, fit, metrics, model_name=model_name, version=version, registered_at=now, training_rows=sizes.get("train", 0),
                 data_sha256=ST.dataset_fingerprint(labelled).first()["fingerprint"])
    models = read_table(spark, registry, "risk_models")
    passed = R.quality_gate(models).filter(F.col("model_version") == version).first()["passed"]
    promoted = passed and trigger != "drift"
    if promoted:
        promote_version(spark, registry, version, threshold)
    R.verify_artifact(models, read_table(spark, registry, "artifact_files"), model_name, version)
    model = R.load_model(models, version, model_name)
    decide_rows(score_rows(rows.filter(F.col("label").isNull()), model), model, threshold, version).write.parquet(f"{registry}/decisions/version={version}")
    decided = spark.read.parquet(f"{registry}/decisions/version={version}").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("decision") == "review").alias("reviews")).first()
    return spark.createDataFrame(
        [(version, trigger, sizes.get("train", 0), sizes.get("test", 0), metrics["roc_auc"], metrics["recall"], passed, promoted, decided["n"], decided["reviews"])],
        "model_version string, trigger string, training_rows bigint, test_rows bigint, roc_auc double, recall double, passed boolean, promoted boolean, "
        "scored_rows bigint, review_rows bigint")


def training_snapshot(spark: SparkSession, data_dir: str, as_of: datetime, output: str | None = None) -> DataFrame:
    """The labelled feature rows as they were known at ``as_of``: events stored, labels noticed and erasures requested by then.

    Stored labels are ignored.  The snapshot is written under its ``as_of`` in
    ``output``, by default a new run folder, with its row count and fingerprint.
    """
    use_utc(spark)
    known = read_table(spark, data_dir, "transaction_events").filter(F.col("created_at") <= F.lit(as_of)).withColumn("label", F.lit(None).cast("smallint"))
    erased = read_table(spark, data_dir, "erasure_requests").filter(F.col("requested_at") <= F.lit(as_of)).select("customer_token")
    notices = read_table(spark, data_dir, "label_notices").filter(F.col("label").isin(0, 1))
    rows = stored_features(ST.stored_events(known.join(erased, "customer_token", "left_anti").select(*known.columns)))
    labelled = rows.drop("label").join(L.latest_labels(notices, as_of=as_of), "transaction_id")
    folder = f"{output or storage.run_folder(spark, 'training_snapshot')}/as_of={as_of:%Y%m%dT%H%M%S}"
    labelled.select("transaction_id", "event_time", "features", F.col("noticed.label").cast("double").alias("label"), F.col("noticed.received_at").alias("labelled_at"),
                    "feature_schema_version").write.parquet(f"{folder}/rows")
    snapshot = spark.read.parquet(f"{folder}/rows")
    ST.dataset_fingerprint(snapshot).write.json(f"{folder}/summary")
    return snapshot
