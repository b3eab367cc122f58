"""Streams that keep lasting results equal one pass over all rows, also after a stop, a replay or rows out of order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskframe.sources.storage import AlreadyPublished, file_names, publish
from riskframe.sources.tables import read_table
from riskframe.streaming.keyed import KeyedTable

SECRET = "made-up test secret"


def same(left, right) -> bool:
    columns = left.columns
    return left.exceptAll(right.select(*columns)).count() == 0 == right.select(*columns).exceptAll(left).count()


@pytest.fixture
def grown(spark, odd, tmp_path):
    """A data folder with a part of the topic and the decisions, and a function that adds the other part."""
    folder = str(tmp_path / "tables")
    tables = {"event_messages": F.crc32(F.encode(F.col("offset").cast("string"), "UTF-8")) % 2, "model_decisions": F.crc32(F.encode("request_id", "UTF-8")) % 2}

    def add(part: int) -> str:
        for name, side in tables.items():
            read_table(spark, odd, name).filter(side == 1 - part).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        return folder

    read_table(spark, odd, "transaction_events").write.parquet(f"{folder}/transaction_events.parquet")
    add(0)
    return folder, add


def keyed(spark, folder: str) -> KeyedTable:
    rows = spark.createDataFrame([], "k string, n int")
    return KeyedTable(spark, folder, key="k", schema=rows.schema, combine=lambda df: df.groupBy("k").agg(F.max("n").alias("n")), buckets=4)


def test_a_batch_rewrites_only_its_buckets_and_a_replay_nothing(spark, tmp_path):
    table = keyed(spark, str(tmp_path))
    assert table.read().count() == 0
    table.merge(spark.createDataFrame([(f"k{i}", 1) for i in range(40)], "k string, n int"), 0)
    before = table._places()
    table.merge(spark.createDataFrame([("k7", 5), ("k7", 3)], "k string, n int"), 1)
    after = table._places()
    assert sum(before[b] != after[b] for b in after) == 1
    table.merge(spark.createDataFrame([("k7", 9)], "k string, n int"), 1)
    assert {r.k: r.n for r in table.read().collect()} == {f"k{i}": 5 if i == 7 else 1 for i in range(40)}
    table.merge(spark.createDataFrame([], "k string, n int"), 2)
    assert table.read().count() == 40


def test_one_of_two_publishers_wins(spark, tmp_path):
    folder = str(tmp_path)
    publish(spark.range(2), folder, "1.parquet")
    with pytest.raises(AlreadyPublished):
        publish(spark.range(9), folder, "1.parquet")
    assert spark.read.parquet(folder).count() == 2 and file_names(spark, folder) == ["1.parquet"]
