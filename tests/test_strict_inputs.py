"""Clauses that no stored row exercises: strict JSON objects, untouched audit values, stable request ids, pruned scans."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskframe.functions.parsing import object_keys
from riskframe.operators import storage
from riskframe.plans import drift, models
from riskframe.sources.tables import read_table


@pytest.mark.parametrize("text, keys", [
    ('{"a": 1, "b": {"c": 2}}', ["a", "b"]), (" {} ", []), ('{"a": 1} junk {', None), ('{"a": 1}{"b": 2}', None), ('{"a": 1}, {"b": 2}', None),
    ('{"a": 1}, "w": {"b": 2}', None), ('{"a": 1}]', None), ("[1]", None), ("7", None), ("", None), (None, None),
])
def test_only_one_object_has_keys(spark, text, keys):
    assert spark.createDataFrame([(text,)], "t string").select(object_keys(F.col("t"))).first()[0] == keys


def test_decisions_have_stable_unique_ids(spark, small, tmp_path):
    events = read_table(spark, small, "transaction_events")
    events.repartition(7, "amount").write.parquet(str(tmp_path / "transaction_events.parquet"))
    read_table(spark, small, "risk_models").write.parquet(str(tmp_path / "risk_models.parquet"))
    first, again = (Counter(map(tuple, models.decide(spark, folder).collect())) for folder in (small, str(tmp_path)))
    assert first == again and max(Counter(row[-1] for row in first).values()) == 1
    assert first.total() == storage.stored_events(events).count()


def test_drift_reads_only_its_windows(spark, small, capsys):
    drift.stored_rows(spark, small, drift.REFERENCE_WINDOW, drift.CURRENT_WINDOW).explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("event_time" in line for line in pushed)
