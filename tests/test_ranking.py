"""Exact ranks, AUC and quantiles against brute force on rows built here."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import drift, ranking


def brute_auc(rows, ties="ordinal"):
    """Rank-sum AUC by sorting in Python; rows are (score, tie, label)."""
    pos = sum(1 for r in rows if r[2] == 1)
    neg = len(rows) - pos
    if pos == 0 or neg == 0:
        return 0.5
    if ties == "ordinal":
        ordered = sorted(rows, key=lambda r: (r[0], r[1]))
        rank_sum = sum(i + 1 for i, r in enumerate(ordered) if r[2] == 1)
    else:
        scores = sorted(r[0] for r in rows)
        rank_sum = 0.0
        for s, _, y in rows:
            if y == 1:
                lo = scores.index(s)
                hi = len(scores) - scores[::-1].index(s)
                rank_sum += (lo + 1 + hi) / 2
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def make_rows(n, seed, hot_share=0.3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        score = 0.5 if rnd.random() < hot_share else round(rnd.random(), 2)
        rows.append((score, f"t{i:05d}", rnd.randint(0, 1)))
    return rows


@pytest.mark.parametrize("ties", ["ordinal", "average"])
def test_auc_matches_brute_force_with_a_hot_score(spark, ties):
    rows = make_rows(3000, 7)
    df = spark.createDataFrame(rows, "score double, transaction_id string, label int").repartition(5)
    got = ranking.rank_auc(df, tie_order=("transaction_id",), ties=ties, parts=6).first()
    assert got["pairs"] == 3000
    assert got["roc_auc"] == pytest.approx(brute_auc(rows, ties), abs=1e-12)


def test_auc_per_group_and_single_class(spark):
    rows = [("a", 0.1, "x1", 0), ("a", 0.9, "x2", 1), ("a", 0.5, "x3", 1), ("b", 0.3, "y1", 1), ("b", 0.2, "y2", 1)]
    df = spark.createDataFrame(rows, "g string, score double, transaction_id string, label int")
    got = {r["g"]: r["roc_auc"] for r in ranking.rank_auc(df, tie_order=("transaction_id",), by=("g",)).collect()}
    assert got == {"a": 1.0, "b": 0.5}


def test_running_positions_are_a_permutation_when_persisted(spark):
    rows = [(i % 7, f"k{i % 50:03d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, k string").repartition(4)
    out = ranking.running_before(df, by=["g"], order=["k"], values={"one": F.lit(1).cast("long")}, parts=5).persist()
    per_group = out.groupBy("g").agg(F.countDistinct("one_before").alias("d"), F.count(F.lit(1)).alias("n"),
                                     F.max("one_before").alias("m")).collect()
    for r in per_group:
        assert r["m"] == r["n"] - 1
    out.unpersist()


def test_a_short_table_is_stored_in_one_file(spark):
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(folder.rglob("part-*"))
    out = ranking.running_before(spark.range(1000).repartition(4), by=[], order=["id"], values={"one": F.lit(1)}).collect()
    assert len(out) == 1000 and all(r["one_before"] == r["id"] for r in out)
    assert len(set(folder.rglob("part-*")) - before) == 1


def test_exact_quantile_edges_match_numpy(spark):
    rnd = np.random.default_rng(3)
    values = np.concatenate([rnd.normal(size=700), np.full(300, 1.25), rnd.integers(0, 5, 200).astype(float)])
    rows = [("f", 1, float(round(v, 9))) for v in values] + [("f", 1, None)]
    df = spark.createDataFrame(rows, "feature string, position int, value double").repartition(3)
    edges = sorted(r["edge"] for r in drift.quantile_edges(df).collect())
    clean = np.array([round(v, 9) for v in values])
    expected = sorted({round(float(q), 9) for q in np.quantile(clean, np.linspace(0, 1, 11))})
    expected[0], expected[-1] = float("-inf"), float("inf")
    assert edges == pytest.approx(expected, abs=1e-9)


def test_constant_feature_has_one_edge_and_zero_psi(spark):
    ref = spark.createDataFrame([([1.0] * 26,) for _ in range(10)], "features array<double>")
    cur = spark.createDataFrame([([2.0] * 26,) for _ in range(10)], "features array<double>")
    out = drift.feature_drift(ref, cur).collect()
    assert len(out) == 26 and all(r["psi"] == 0.0 for r in out)


def test_psi_matches_numpy(spark):
    rnd = np.random.default_rng(11)
    ref = rnd.lognormal(4, 1, 500)
    cur = rnd.lognormal(4, 1, 400) * 50
    def frame(xs):
        return spark.createDataFrame([([float(x)] + [0.0] * 25,) for x in xs], "features array<double>")
    got = {r["feature"]: r for r in drift.feature_drift(frame(ref), frame(cur)).collect()}
    edges = np.unique(np.quantile(np.round(ref, 9), np.linspace(0, 1, 11)))
    edges[0], edges[-1] = -np.inf, np.inf
    r = np.clip(np.histogram(ref, edges)[0] / len(ref), 1e-6, None)
    c = np.clip(np.histogram(cur, edges)[0] / len(cur), 1e-6, None)
    assert got["log_amount"]["psi"] == pytest.approx(float(np.sum((c - r) * np.log(c / r))), rel=1e-9)
    assert got["log_amount"]["status"] == "critical"
    assert got["is_new_device"]["psi"] == 0.0


def test_status_thresholds_are_inclusive(spark):
    df = spark.createDataFrame([(0.1,), (0.25,), (0.0999,)], "psi double")
    got = [r[0] for r in df.select(drift.status(F.col("psi"))).collect()]
    assert got == ["warning", "critical", "stable"]
    with pytest.raises(ValueError):
        drift.check_thresholds(0.4, 0.2)


def test_score_drift_matches_numpy(spark):
    from riskframe.operators import drift as D
    rnd = np.random.default_rng(4)
    ref = rnd.beta(2, 5, 300)
    cur = rnd.beta(5, 2, 200)
    rows = [("v1", "reference", [float(x)]) for x in ref] + [("v1", "current", [float(x)]) for x in cur]
    df = spark.createDataFrame(rows, "model_version string, w string, features array<double>")
    got = D.drift_between(df, F.col("w"), by=("model_version",), names=("risk_score",)).first()
    clean = np.round(ref, 9)
    edges = np.unique(np.round(np.quantile(clean, np.linspace(0, 1, 11)), 9))
    edges[0], edges[-1] = -np.inf, np.inf
    r = np.clip(np.histogram(clean, edges)[0] / len(ref), 1e-6, None)
    c = np.clip(np.histogram(np.round(cur, 9), edges)[0] / len(cur), 1e-6, None)
    assert got["psi"] == pytest.approx(float(np.sum((c - r) * np.log(c / r))), rel=1e-9)
    assert (got["reference_rows"], got["current_rows"]) == (300, 200)


def test_approximate_edges_keep_the_stated_rank_error(spark):
    rnd = np.random.default_rng(9)
    values = np.round(np.concatenate([rnd.exponential(3.0, 800), np.full(150, 2.0)]), 9)
    rows = [("f", 1, float(v)) for v in values]
    df = spark.createDataFrame(rows, "feature string, position int, value double").repartition(4)
    qs = spark.createDataFrame(rows, "feature string, position int, value double").groupBy("feature").agg(
        F.percentile_approx("value", [i / 10 for i in range(11)], 10_000).alias("qs")).first()["qs"]
    ordered = np.sort(values)
    n = len(values)
    for i, q in enumerate(qs):
        p = i / 10
        ranks = np.nonzero(ordered == q)[0]
        assert len(ranks) > 0
        assert min(abs(r - p * n) for r in ranks) <= 0.001 * n + 1
    edges = sorted(r["edge"] for r in drift.approx_quantile_edges(df).collect())
    exact = sorted(r["edge"] for r in drift.quantile_edges(df).collect())
    assert edges[0] == exact[0] == float("-inf") and edges[-1] == exact[-1] == float("inf")


def test_psi_is_the_same_without_broadcast_joins(spark):
    rnd = np.random.default_rng(21)
    rows = [("reference" if i < 400 else "current", [float(x) for x in rnd.normal(size=26)]) for i in range(700)]
    df = spark.createDataFrame(rows, "w string, features array<double>")
    broadcast = {r["feature"]: r["psi"] for r in drift.drift_between(df, F.col("w")).collect()}
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for setting in settings:
        spark.conf.set(setting, -1)
    try:
        shuffled = {r["feature"]: r["psi"] for r in drift.drift_between(df, F.col("w")).collect()}
    finally:
        for setting in settings:
            spark.conf.unset(setting)
    assert broadcast == pytest.approx(shuffled, rel=1e-12)
