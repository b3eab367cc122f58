"""Score explanations and late events against plain Python over the test tables."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from riskframe import contract
from riskframe.operators import storage as ST
from riskframe.operators.features import stored_features
from riskframe.plans import monitoring
from riskframe.sources.tables import read_table

ARRIVALS = "topic string, partition int, offset long, broker_time timestamp, event_time timestamp"


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    monitoring.pairs(spark, folder)  # sets the session's time zone
    events = read_table(spark, folder, "transaction_events").filter(ST.keeps_event_checks())
    features = stored_features(events, keep=("created_at",)).collect()
    models = {(m.model_name, m.model_version): m for m in read_table(spark, folder, "risk_models").collect()}
    return folder, features, models, read_table(spark, folder, "model_decisions").collect()


def parts(model, values) -> np.ndarray:
    return np.array(model.weights) * (np.array(values) - model.mean) / model.scale


def test_feature_importance_equals_plain_means(spark, tables):
    folder, features, models, decisions = tables
    since = (monitoring.data_clock(read_table(spark, folder, "transaction_events")) - timedelta(days=7)).replace(tzinfo=None)
    recent, live = defaultdict(list), defaultdict(list)
    for r in features:
        if r.label is not None and r.event_time >= since:
            recent[r.transaction_id].append(r.features)
    for d in decisions:
        live[d.model_name, d.model_version] += recent[d.transaction_id]
    want = {(*v, name): (len(live[v]), j + 1, mean, part) for v, m in models.items() if live[v]
            for j, (name, mean, part) in enumerate(zip(contract.FEATURE_NAMES, np.mean(live[v], axis=0), parts(m, np.mean(live[v], axis=0))))}
    got = {(r.model_name, r.model_version, r.feature): (r.live_rows, r.position, r.live_mean, r.contribution) for r in monitoring.model_feature_importance(spark, folder).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)
