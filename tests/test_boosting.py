"""Boosted trees: sums by feature against plain ones, and what they learn."""

from __future__ import annotations

import numpy as np

from riskframe.operators import boosting


def sample(rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Made-up rows whose label depends on two features together and on neither alone."""
    pick = np.random.default_rng(4)
    features = np.stack([pick.random(rows), pick.integers(0, 2, rows), pick.normal(size=rows), np.ones(rows)], 1)
    return features, (features[:, 0] > 0.4) ^ (features[:, 1] == 1)


def test_sums_of_packed_features_equal_those_of_each_feature():
    features, labels = sample(500)
    bins = boosting.Bins((np.array([0.2, 0.4, 0.7]), np.array([0.0]), np.array([-1.0, 0.5]), np.array([])), ((0, 1), (2, 3)))
    tree = boosting.Tree({0: (0, 1), 2: (1, 0)})
    got = boosting._sums(bins, tree, 2, 3.0, 1.0, (1, 2), (0, bins.encode(features), labels, np.zeros(500, np.float32)))
    right = features[:, 0] > 0.4
    node = np.where(right, 2 + (features[:, 1] > 0), 0)
    slope = np.where(labels, -1.5, 0.5)
    for k in range(4):
        for j, edges in enumerate(bins.edges):
            for b in range(len(edges) + 1):
                rows = (node == k) & (np.searchsorted(edges, features[:, j]) == b)
                assert np.allclose(got[:, k, j, b], [slope[rows].sum(), np.where(labels, 0.75, 0.25)[rows].sum()])


def test_trees_learn_features_that_only_tell_together(spark, monkeypatch):
    monkeypatch.setattr(boosting, "FRESH", 4)
    monkeypatch.setattr(boosting, "CHUNK_ROWS", 700)
    features, labels = sample(3000)
    rows = spark.createDataFrame([(k, x.tolist(), float(y)) for k, (x, y) in enumerate(zip(features, labels))], "id int, features array<double>, label double").repartition(3)
    model = boosting.fit(rows, weight=1.0, trees=10, depth=4, step=0.5, sampled=1.0, seed=1)
    scored = model.scored(rows).collect()
    assert len(scored) == 3000 and "features" not in scored[0]
    assert np.mean([(r.score > 0.5) == (r.label == 1) for r in scored]) > 0.97
