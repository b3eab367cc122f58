"""Turns raw documents into packed training sequences.

Each stage gets the rows its predecessor kept and returns those that go on,
with the same columns; the last returns the packed sequences.  ``run`` stores
every stage's result in the shared checkpoint folder before the next one
starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskframe.llm.common import as_table, only_kept
from riskframe.llm.exact_dedup import exact_duplicates
from riskframe.llm.jobs import END_OF_DOCUMENT, vocabulary
from riskframe.llm.near_dedup import near_duplicates
from riskframe.llm.packing import pack_documents
from riskframe.llm.quality import judge_quality
from riskframe.llm.secrets import redact_secrets
from riskframe.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_quality(docs, carry=docs.columns).where("kept").select("document.*")


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return only_kept(docs, exact_duplicates(docs))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return only_kept(docs, near_duplicates(docs))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts and count the characters anew."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, vocabulary(), end_id=END_OF_DOCUMENT)


STAGES = [("quality", quality), ("exact_copies", exact_copies), ("near_copies", near_copies), ("secrets", secrets), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = as_table(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
