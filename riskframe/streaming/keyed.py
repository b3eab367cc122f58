"""A stored table with one row for each key, kept up to date by a stream.

Rows lie in buckets by hash of their key.  A micro-batch rewrites only the
buckets whose keys it holds, into a new folder; a small list of which folder
holds each bucket is then published as the batch's commit.  Readers follow
the latest commit, so they see a batch as a whole or not at all, and a
replayed batch finds its commit and changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.sources.storage import file_names, publish

BUCKET = "_bucket"


class KeyedTable:
    """The table in ``folder``; ``combine`` reduces any rows of ``schema`` to one for each ``key``.

    ``combine`` must give the same result however the rows are grouped and
    ordered on the way.  Take so many ``buckets`` that one of them is a
    moderate file; their number is fixed with the first batch.
    """

    def __init__(self, spark: SparkSession, folder: str, *, key: str, schema: StructType, combine: Callable[[DataFrame], DataFrame], buckets: int = 64):
        self.spark, self.folder, self.key, self.schema, self.combine, self.buckets = spark, folder.rstrip("/"), key, schema, combine, buckets

    def _commits(self) -> list[str]:
        return file_names(self.spark, f"{self.folder}/commits")

    def _places(self) -> dict[int, str]:
        """The folder that holds each bucket's rows, as of the latest commit."""
        commits = self._commits()
        if not commits:
            return {}
        rows = self.spark.read.schema("bucket int, place string").parquet(f"{self.folder}/commits/{commits[-1]}").collect()
        return {r.bucket: r.place for r in rows}

    def _read(self, places: list[str]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/{p}" for p in sorted(places)])

    def read(self) -> DataFrame:
        """The table as of the latest commit."""
        return self._read(list(self._places().values()))

    def merge(self, rows: DataFrame, batch: int) -> None:
        """Combine ``rows`` into the table as batch number ``batch``, unless that batch is committed already."""
        name = f"{batch:012d}.parquet"
        if name in self._commits():
            return
        places = self._places()
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        rows = self.combine(rows).persist()
        try:
            touched = [r[0] for r in rows.select(bucket).distinct().collect()]
            held = self._read([places[b] for b in touched if b in places])
            written = f"rows/{uuid.uuid4().hex}"
            merged = self.combine(held.unionByName(rows)).withColumn(BUCKET, bucket)
            merged.repartition(F.col(BUCKET)).write.partitionBy(BUCKET).parquet(f"{self.folder}/{written}")
        finally:
            rows.unpersist()
        places |= {b: f"{written}/{BUCKET}={b}" for b in touched}
        publish(self.spark.createDataFrame(sorted(places.items()), "bucket int, place string"), f"{self.folder}/commits", name)
