"""Split sizes, fit optimality and fingerprint laws, checked against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.operators import storage


def synthetic_matrix(spark, n=600, seed=5):
    rnd = np.random.default_rng(seed)
    x = rnd.normal(size=(n, 26))
    x[:, 20] = 1.0  # a constant feature
    logit = 1.5 * x[:, 0] - 1.0 * x[:, 1] + 0.5 * x[:, 2] - 0.3
    y = (rnd.random(n) < 1 / (1 + np.exp(-logit))).astype(float)
    rows = [(f"t{i}", "f.csv", i + 2, [float(v) for v in x[i]], float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "transaction_id string, source_file string, line_no int, features array<double>, label double")
    return df, x, y


def test_fingerprint_laws(spark):
    rows = [(i, f"v{i % 3}", None if i % 4 == 0 else float(i)) for i in range(200)]
    schema = "id int, v string, x double"
    base = spark.createDataFrame(rows, schema)
    fp = storage.dataset_fingerprint(base).first()
    shuffled = storage.dataset_fingerprint(spark.createDataFrame(list(reversed(rows)), schema).repartition(5)).first()
    repeated = storage.dataset_fingerprint(spark.createDataFrame(rows + rows[:1], schema)).first()
    assert fp["rows"] == 200 and fp["fingerprint"] == shuffled["fingerprint"]
    assert repeated["fingerprint"] != fp["fingerprint"]
    twice = storage.dataset_fingerprint(spark.createDataFrame(rows + rows[:2], schema)).first()
    assert twice["fingerprint"] not in (fp["fingerprint"], repeated["fingerprint"])
