"""A model's life in one registry: trained, promoted, loaded, rolled back, and refused once its artifact changed."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from riskframe.plans import models, training
from riskframe.sources import storage


def champion(spark, registry):
    return models.load_champion(spark, registry, datetime.now(timezone.utc))


def test_train_promote_score_and_roll_back(spark, small, tmp_path):
    registry = str(tmp_path / "registry")
    first = training.train_and_register(spark, small, registry, minimum_roc_auc=0.0, minimum_recall=0.0).first()
    assert first["promoted"]
    model, threshold = champion(spark, registry)
    assert model.model_version == first["model_version"] and len(model.weights) == 26

    rejected = spark.read.parquet(f"{registry}/quarantine/{first['model_version']}/rows").filter("outcome = 'rejected'")
    landed = spark.read.parquet(f"{small}/raw_transactions.parquet").count()
    assert rejected.filter("error is null").count() == 0
    assert rejected.count() + first["training_rows"] + first["test_rows"] == landed

    with pytest.raises(training.QualityGateError):
        training.train_and_register(spark, small, registry, minimum_roc_auc=1.1)
    assert champion(spark, registry)[0].model_version == first["model_version"]
    second = spark.read.parquet(f"{registry}/risk_models.parquet").agg(F.max("model_version")).first()[0]
    models.promote(spark, registry, second, 0.7)
    assert champion(spark, registry)[0].model_version == second and champion(spark, registry)[1] == 0.7
    models.promote(spark, registry, first["model_version"], threshold)
    assert models.champion_history(spark, registry).filter("is_rollback").count() == 1

    now, output = datetime.now(timezone.utc), str(tmp_path / "scored")
    decided = models.score_with_champion(spark, small, now, registry=registry, output=output)
    again = models.score_with_champion(spark, small, now, registry=registry, output=output)
    models.score_with_champion(spark, small, now, "another run", registry=registry, output=output)
    assert again.count() == decided.count() == decided.select("request_id").distinct().count()
    assert spark.read.parquet(f"{output}/decisions").count() == 2 * decided.count()
    assert {r["model_version"] for r in decided.select("model_version").distinct().collect()} == {first["model_version"]}


def test_changed_artifact_is_refused(spark, tmp_path):
    registry = str(tmp_path)
    content = b"coefficients"
    row = ("m", "1", datetime(2026, 1, 1, tzinfo=timezone.utc), [0.0], [0.0], [1.0], 0.0, "a.json")
    table = spark.createDataFrame([row], "model_name string, model_version string, registered_at timestamp, weights array<double>, "
                                         "mean array<double>, scale array<double>, bias double, artifact_path string")
    table.withColumn("artifact_sha256", F.sha2(F.lit(content), 256)).write.parquet(f"{registry}/risk_models.parquet")
    spark.createDataFrame([("a.json", content + b" changed")], "path string, content binary").write.parquet(f"{registry}/artifact_files.parquet")
    with pytest.raises(ValueError, match="mismatch"):
        models.promote(spark, registry, "1")


def at(day: int) -> datetime:
    return datetime(2026, 1, day, tzinfo=timezone.utc)


@pytest.fixture
def registry(spark, tmp_path) -> str:
    """Versions 1 to 5, of which 2 has a changed artifact, 3 fails the quality gate and 5 was never promoted."""
    folder, models, files = str(tmp_path / "registry"), [], []
    for version in "12345":
        content = f"coefficients {version}".encode()
        metrics = {"roc_auc": 0.5 if version == "3" else 0.9, "recall": 0.5}
        models.append(("m", version, at(1), [0.0], [0.0], [1.0], 0.0, f"{version}.json", hashlib.sha256(content).hexdigest(), metrics, f"data {version}"))
        files.append((f"{version}.json", content + b" changed" * (version == "2")))
    spark.createDataFrame(models, "model_name string, model_version string, registered_at timestamp, weights array<double>, mean array<double>, scale array<double>, "
                                  "bias double, artifact_path string, artifact_sha256 string, metrics map<string, double>, data_sha256 string").write.parquet(f"{folder}/risk_models.parquet")
    spark.createDataFrame(files, "path string, content binary").write.parquet(f"{folder}/artifact_files.parquet")
    promotions = [("m", "1", 0.4, at(2)), ("m", "2", 0.5, at(3)), ("m", "3", 0.5, at(4)), ("m", "4", 0.6, at(5)), ("m", "1", 0.9, at(20))]
    spark.createDataFrame(promotions, "model_name string, model_version string, threshold double, promoted_at timestamp").write.parquet(f"{folder}/model_promotions.parquet")
    return folder


def test_rollback_restores_the_last_healthy_version(spark, registry):
    row = models.rollback_champion(spark, registry, at(10), registry=registry).first()
    assert (row.from_version, row.to_version, row.threshold, row.data_sha256, row.from_status) == ("4", "1", 0.4, "data 1", "ok")
    assert models.load_champion(spark, registry, at(11))[0].model_version == "1"
    assert [tuple(r) for r in spark.read.parquet(f"{registry}/incidents.parquet").collect()] == [tuple(row)]
    given = models.rollback_champion(spark, registry, at(12), "5", registry=registry).first()
    assert (given.from_version, given.to_version, given.threshold) == ("1", "5", 0.5)
    for wrong in ({"as_of": at(13), "model_version": "2"}, {"as_of": at(13), "model_version": "9"}, {"as_of": at(1)}, {"as_of": at(12)}):
        with pytest.raises(ValueError):
            models.rollback_champion(spark, registry, **wrong, registry=registry)
    assert spark.read.parquet(f"{registry}/model_promotions.parquet").count() == 7


def test_of_two_rollbacks_at_once_one_succeeds(spark, registry, monkeypatch):
    """The second run starts after the first has read the registry and before it promotes."""
    load, others = models.R.load_model, []

    def interrupted(*args):
        if not others:
            others.append(None)
            others[0] = models.rollback_champion(spark, registry, at(11), registry=registry).first()
        return load(*args)

    monkeypatch.setattr(models.R, "load_model", interrupted)
    with pytest.raises(storage.AlreadyPublished):
        models.rollback_champion(spark, registry, at(10), registry=registry)
    assert others[0].to_version == "1"
    assert spark.read.parquet(f"{registry}/model_promotions.parquet").count() == 6 and spark.read.parquet(f"{registry}/incidents.parquet").count() == 1
