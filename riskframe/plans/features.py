"""Feature jobs: features of landed transactions, wire form, CSV export,
standardization statistics and the stored feature backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import contract
from riskframe.operators import features as FO
from riskframe.operators import history
from riskframe.operators import storage as ST
from riskframe.operators import validation
from riskframe.plans.validation import judged
from riskframe.sources import storage
from riskframe.sources.csv import write_transaction_csv
from riskframe.sources.tables import read_table, use_utc


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed transactions, typed, with file and line (repeats kept)."""
    return validation.valid_rows(judged(spark, data_dir))


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine numeric features of each valid landed transaction."""
    return FO.numeric_features(valid_transactions(spark, data_dir))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seventeen indicator features of each valid landed transaction."""
    return FO.one_hot_features(valid_transactions(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str, require_labels: bool = False) -> DataFrame:
    """Versioned 26-feature rows of valid landed transactions.

    With ``require_labels`` the rows without a label are not featurized and
    any of them fails the job (as does empty input), checked by one aggregate
    before the matrix is returned.
    """
    matrix = FO.feature_matrix(valid_transactions(spark, data_dir))
    if require_labels:
        FO.require_labelled_matrix(matrix)
    return matrix


def serialize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed transactions in their JSON wire form."""
    return FO.serialize_transactions(valid_transactions(spark, data_dir))


def csv_sink(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write valid landed transactions as CSV with a header; report rows and files written.

    Rows are counted by an observation on the write itself, so the data is
    computed once.  They go to the new folder ``<output>/transactions``; by
    default ``output`` is a run folder.
    """
    from pyspark.sql import Observation

    folder = output or storage.run_folder(spark, "csv_sink")
    rendered = FO.csv_columns(valid_transactions(spark, data_dir))
    observed = Observation("csv_sink")
    write_transaction_csv(rendered.observe(observed, F.count(F.lit(1)).alias("rows")), f"{folder}/transactions")
    rows = observed.get["rows"]
    files = _count_files(spark, f"{folder}/transactions", ".csv")
    return spark.createDataFrame([(rows, files)], "rows_written bigint, files_written int")


def _count_files(spark: SparkSession, folder: str, suffix: str) -> int:
    """Number of data files in a folder written by this job."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(1 for st in fs.listStatus(path) if st.getPath().getName().endswith(suffix))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature mean and population deviation over valid, labelled landed rows."""
    matrix = FO.feature_matrix(valid_transactions(spark, data_dir)).filter(F.col("label").isNotNull())
    return FO.standardize_stats(matrix)


def stored_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the distinct stored events that keep the stored checks."""
    use_utc(spark)
    events = ST.stored_events(read_table(spark, data_dir, "transaction_events"))
    return FO.stored_features(events)


def feature_backfill(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the versioned feature table of all stored events, partitioned by event date.

    The feature version is written with the table (a ``_feature_schema``
    marker file) and in every row; the written table is read back and returned.
    Rows are gathered by date before the write, with large days in several
    parts, so the number of files follows the data.  ``output`` is a new folder
    to write to, by default a run folder.
    """
    folder = output or storage.run_folder(spark, "feature_backfill")
    rows = stored_feature_rows(spark, data_dir).drop("event_time")
    rows.hint("rebalance", F.col("event_date")).write.partitionBy("event_date").parquet(f"{folder}/features")
    spark.createDataFrame([(contract.FEATURE_SCHEMA_VERSION, list(contract.FEATURE_NAMES))],
                          "feature_schema_version string, features array<string>") \
        .coalesce(1).write.json(f"{folder}/_feature_schema")
    written = spark.read.parquet(f"{folder}/features")
    return written.select("transaction_id", "customer_token", "event_date", "features", "label", "feature_schema_version")


def customer_velocity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored event's landed hourly velocity and chargeback history against those recomputed from the stored events."""
    use_utc(spark)
    return history.velocity_check(read_table(spark, data_dir, "transaction_events"), read_table(spark, data_dir, "label_notices"))
