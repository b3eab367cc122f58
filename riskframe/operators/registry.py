"""The model registry as tables: models, promotions and stored artifact files.

* ``risk_models``: one row per registered version with its coefficients,
  lineage and test metrics.
* ``model_promotions``: an append-only champion pointer; the latest row at
  a time wins, and promoting an older version again is a rollback.
* ``artifact_files``: stored model files as a binary file scan returns them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe import contract


@dataclass(frozen=True)
class Model:
    """A registered logistic model, small enough to live on the driver."""

    model_name: str
    model_version: str
    weights: list[float]
    mean: list[float]
    scale: list[float]
    bias: float
    artifact_path: str | None = None
    artifact_sha256: str | None = None
    metrics: dict[str, float] | None = None
    registered_at: datetime | None = None


def load_model(models: DataFrame, model_version: str, model_name: str | None = None) -> Model:
    """Fetch one registered version; an unknown version is an error."""
    cond = F.col("model_version") == model_version
    if model_name is not None:
        cond &= F.col("model_name") == model_name
    rows = models.filter(cond).limit(2).collect()
    if not rows:
        raise ValueError(f"unknown model version: {model_version}")
    if len(rows) > 1 and model_name is None and rows[0]["model_name"] != rows[1]["model_name"]:
        raise ValueError(f"model version {model_version} is registered under several names")
    return model_from_row(rows[0])


def model_from_row(r) -> Model:
    return Model(
        model_name=r["model_name"], model_version=r["model_version"],
        weights=list(r["weights"]), mean=list(r["mean"]), scale=list(r["scale"]), bias=float(r["bias"]),
        artifact_path=r["artifact_path"] if "artifact_path" in r else None,
        artifact_sha256=r["artifact_sha256"] if "artifact_sha256" in r else None,
        metrics=dict(r["metrics"]) if "metrics" in r and r["metrics"] is not None else None,
        registered_at=r["registered_at"] if "registered_at" in r else None,
    )


def artifact_content(model: Model, feature_schema_version: str, features: tuple[str, ...]) -> bytes:
    """The stored file of a model: one JSON object with its identity, features and coefficients."""
    return json.dumps({
        "model_name": model.model_name, "model_version": model.model_version,
        "feature_schema_version": feature_schema_version, "features": list(features),
        "weights": model.weights, "mean": model.mean, "scale": model.scale, "bias": model.bias,
    }, sort_keys=True).encode()


def champion_at(promotions: DataFrame, as_of: datetime, model_name: str | None = None) -> tuple[str, str, float]:
    """(model_name, model_version, threshold) of the latest promotion at or before ``as_of``.

    Raises when nothing was promoted by then.
    """
    eligible = promotions.filter(F.col("promoted_at") <= F.lit(as_of))
    if model_name is not None:
        eligible = eligible.filter(F.col("model_name") == model_name)
    row = eligible.agg(F.max_by(F.struct("model_name", "model_version", "threshold"), "promoted_at").alias("c")).first()
    if row is None or row["c"] is None:
        raise ValueError(f"no model was promoted at or before {as_of}")
    return row["c"]["model_name"], row["c"]["model_version"], float(row["c"]["threshold"])


def rollback_target(promotions: DataFrame, models: DataFrame, files: DataFrame, *, as_of: datetime, model_version: str | None = None,
                    threshold: float | None = None) -> tuple[str, str, str | None, str, float]:
    """What a rollback at ``as_of`` changes: model name, current version, its artifact's status, restored version and threshold.

    Without a ``model_version`` the restored one is the last promoted of the
    model's other versions whose artifact is intact and that pass the quality
    gate.  Its threshold is the given one, else that of its latest promotion,
    else the default.
    """
    known = promotions.filter(F.col("promoted_at") <= F.lit(as_of))
    same = known.groupBy("promoted_at").agg(F.count(F.lit(1)).alias("n")).filter((F.col("n") > 1) | (F.col("promoted_at") == F.lit(as_of))).first()
    if same is not None:
        raise ValueError(f"another promotion shares the time {same['promoted_at']}")
    name, current, _ = champion_at(known, as_of)
    audit = checksum_audit(models, files).filter(F.col("model_name") == name).select("model_version", "status").distinct()
    status = audit.filter(F.col("model_version") == current).first()
    latest = known.filter(F.col("model_name") == name).groupBy("model_version").agg(
        F.max("promoted_at").alias("promoted_at"), F.max_by("threshold", "promoted_at").alias("threshold"))
    intact = audit.filter("status = 'ok'").join(latest, "model_version", "left")
    if model_version is not None:
        found = intact.filter(F.col("model_version") == model_version).first()
    else:
        healthy = quality_gate(models).filter(F.col("passed") & (F.col("model_name") == name)).select("model_version")
        others = intact.filter(F.col("promoted_at").isNotNull() & (F.col("model_version") != current)).join(healthy, "model_version", "left_semi")
        found = others.orderBy(F.desc("promoted_at")).first()
    if found is None:
        raise ValueError(f"no intact version of {name} to go back to" + (f": {model_version}" if model_version else ""))
    chosen = next(t for t in (threshold, found["threshold"], contract.DEFAULT_THRESHOLD) if t is not None)
    return name, current, status and status["status"], found["model_version"], float(chosen)


def checksum_audit(models: DataFrame, files: DataFrame) -> DataFrame:
    """Each registered artifact against its recorded SHA-256.

    status: 'missing_checksum' (no expected hash), 'missing_file', 'mismatch'
    or 'ok'.  Files that no model names are ignored.
    """
    hashed = files.select(F.col("path").alias("artifact_path"), F.sha2(F.col("content"), 256).alias("actual"))
    joined = models.select("model_name", "model_version", "artifact_path",
                           F.col("artifact_sha256").alias("expected")).join(hashed, "artifact_path", "left")
    status = (
        F.when(F.col("expected").isNull() | (F.col("expected") == ""), F.lit("missing_checksum"))
        .when(F.col("actual").isNull(), F.lit("missing_file"))
        .when(F.col("actual") != F.col("expected"), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("model_name", "model_version", "artifact_path", "expected", "actual", status.alias("status"))


def verify_artifact(models: DataFrame, files: DataFrame, model_name: str, model_version: str) -> None:
    """Fail unless the version's artifact exists and matches its recorded checksum."""
    row = (checksum_audit(models, files)
           .filter((F.col("model_name") == model_name) & (F.col("model_version") == model_version))
           .select("status").first())
    if row is None:
        raise ValueError(f"model {model_name} {model_version} is not registered")
    if row["status"] != "ok":
        raise ValueError(f"artifact check failed for {model_name} {model_version}: {row['status']}")


def champion_history(promotions: DataFrame, models: DataFrame) -> DataFrame:
    """Champion intervals per model name: [valid_from, valid_to) per promotion.

    is_rollback: the promoted version was registered before the version it
    replaces.  registered: a risk_models row exists.  Two promotions of one
    model at the same time fail the job.
    """
    registered = models.select("model_name", "model_version", "registered_at").dropDuplicates(["model_name", "model_version"])
    p = promotions.join(registered, ["model_name", "model_version"], "left")
    w = Window.partitionBy("model_name").orderBy("promoted_at")
    same_time = F.count(F.lit(1)).over(Window.partitionBy("model_name", "promoted_at"))
    previous_registered = F.lag("registered_at").over(w)
    out = p.select(
        "model_name", "model_version", "threshold",
        F.when(same_time > 1, F.raise_error(F.lit("two promotions share one promoted_at")))
        .otherwise(F.col("promoted_at")).alias("valid_from"),
        F.lead("promoted_at").over(w).alias("valid_to"),
        F.coalesce(F.col("registered_at") < previous_registered, F.lit(False)).alias("is_rollback"),
        F.col("registered_at").isNotNull().alias("registered"),
    )
    return out


def quality_gate(models: DataFrame, *, minimum_roc_auc: float = contract.MINIMUM_ROC_AUC,
                 minimum_recall: float = contract.MINIMUM_RECALL) -> DataFrame:
    """Pass or fail each registered candidate on recorded AUC and recall (missing counts 0)."""
    auc = F.coalesce(F.col("metrics")["roc_auc"], F.lit(0.0))
    recall = F.coalesce(F.col("metrics")["recall"], F.lit(0.0))
    base = models.select("model_name", "model_version", auc.alias("roc_auc"), recall.alias("recall")) \
        .dropDuplicates(["model_name", "model_version"])
    return gate_columns(base, minimum_roc_auc=minimum_roc_auc, minimum_recall=minimum_recall)


def gate_columns(df: DataFrame, *, minimum_roc_auc: float, minimum_recall: float) -> DataFrame:
    """Add passed, failures and message for ``roc_auc`` and ``recall`` columns."""
    failures = F.array_compact(F.array(
        F.when(F.col("roc_auc") < minimum_roc_auc,
               F.format_string("roc_auc=%.4f < %.4f", F.col("roc_auc"), F.lit(float(minimum_roc_auc)))),
        F.when(F.col("recall") < minimum_recall,
               F.format_string("recall=%.4f < %.4f", F.col("recall"), F.lit(float(minimum_recall)))),
    ))
    return df.withColumn("failures", failures).withColumns({
        "passed": F.size("failures") == 0,
        "message": F.array_join("failures", "; "),
    }).select(*df.columns, "passed", "failures", "message")
