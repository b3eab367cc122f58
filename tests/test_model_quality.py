"""Held-out quality of the fitted models on the 0.01 scale landed transactions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from riskframe.plans import training


def numpy_auc(labels, scores):
    """Rank-sum AUC with average ranks for ties."""
    labels = np.asarray(labels, dtype=float)
    scores = np.asarray(scores, dtype=float)
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    sorted_scores = scores[order]
    i = 0
    while i < len(scores):
        j = i
        while j + 1 < len(scores) and sorted_scores[j + 1] == sorted_scores[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_train_and_register_passes_the_gate(spark, small, tmp_path):
    row = training.train_and_register(spark, small, registry=str(tmp_path / "registry")).first()
    assert row["passed"] and row["promoted"]
    assert row["training_rows"] + row["test_rows"] == training.labelled_matrix(spark, small).count()
    models = spark.read.parquet(str(tmp_path / "registry" / "risk_models.parquet"))
    promotions = spark.read.parquet(str(tmp_path / "registry" / "model_promotions.parquet"))
    assert models.count() == 1 and promotions.count() == 1
    assert len(models.first()["weights"]) == 26
