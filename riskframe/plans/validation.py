"""Jobs over landed CSV transactions: scan, normalize, judge, split and report.

Every job reads the ``raw_transactions`` table of a data folder, which holds
the landed CSV exports as text with their file and line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import contract
from riskframe.operators import reports, validation
from riskframe.sources import storage
from riskframe.sources.csv import landed_text
from riskframe.sources.tables import read_table, spread, use_utc


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed transactions as CSV text, by header name, with file and line."""
    use_utc(spark)
    return landed_text(spread(read_table(spark, data_dir, "raw_transactions")))


def judged(spark: SparkSession, data_dir: str, *, keep_raw: bool = False) -> DataFrame:
    """Every landed row, normalized and judged against the contract."""
    return validation.judge(landed(spark, data_dir), keep_raw=keep_raw)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows as text exactly as stored (null fields as ''), with file and line."""
    return landed(spark, data_dir)


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows coerced to typed values, with the first field that failed to parse."""
    return validation.normalize(landed(spark, data_dir))


def domain_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed row: position, transaction id, valid flag and the contract error."""
    return judged(spark, data_dir).select("source_file", "line_no", "transaction_id", "valid", "error")


def split_and_quarantine(spark: SparkSession, data_dir: str, *, require_labels: bool = False,
                         output: str | None = None) -> tuple[DataFrame, str]:
    """Judge every landed row once and write it to a valid or a quarantine output.

    The rows are written in one pass, partitioned by outcome; the valid part is
    read back, so later steps do not judge the input again.  With
    ``require_labels`` valid rows without a label go to quarantine with the
    summary message 'N rows are missing is_fraud'.  Returns the valid rows and
    the folder written to: ``output``, or a new run folder.
    """
    rows = judged(spark, data_dir, keep_raw=True)
    unlabelled = F.col("valid") & F.col("is_fraud").isNull()
    outcome = F.when(F.col("valid") & (F.lit(not require_labels) | ~unlabelled), F.lit("valid")).otherwise(F.lit("rejected"))
    error = F.col("error")
    if require_labels:
        error = F.when(unlabelled, F.lit("is_fraud is required")).otherwise(error)
    folder = output or storage.run_folder(spark, "split_valid_rejected")
    out = rows.select(
        *contract.TRANSACTION_FIELDS, "source_file", "line_no",
        F.col(validation.RAW_STRUCT), error.alias("error"), outcome.alias("outcome"),
    )
    out.write.partitionBy("outcome").parquet(f"{folder}/rows")
    written = spark.read.schema(out.schema).parquet(f"{folder}/rows")
    valid = written.filter(F.col("outcome") == "valid")
    if require_labels:
        moved = written.filter((F.col("outcome") == "rejected") & (F.col("error") == "is_fraud is required")).count()
        summary = spark.createDataFrame([(validation_summary(moved), moved)], "message string, rows long")
        summary.write.json(f"{folder}/summary")
    return valid.select(*contract.TRANSACTION_FIELDS, "source_file", "line_no"), folder


def validation_summary(moved: int) -> str | None:
    """'N rows are missing is_fraud' for N > 0, else None."""
    return f"{moved} rows are missing is_fraud" if moved > 0 else None


def split_valid_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed rows, typed; rejected rows are written to quarantine with their error."""
    valid, _ = split_and_quarantine(spark, data_dir)
    return valid


def require_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and labelled landed rows; unlabelled valid rows go to quarantine too."""
    valid, _ = split_and_quarantine(spark, data_dir, require_labels=True)
    return valid


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and health per source file."""
    return reports.validation_report(judged(spark, data_dir))


def invalid_rate_gate(spark: SparkSession, data_dir: str, max_invalid_rate: float = contract.MAX_INVALID_RATE) -> DataFrame:
    """Pass or fail the landed batch by its share of invalid rows."""
    return reports.invalid_rate_gate(judged(spark, data_dir), max_invalid_rate=max_invalid_rate)


def error_sample(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """The first ``limit`` row errors in input order."""
    return reports.error_sample(judged(spark, data_dir), limit=limit)


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows counted by failing rule."""
    return reports.rejection_reasons(judged(spark, data_dir))


def inspect_transactions(spark: SparkSession, data_dir: str, require_labels: bool = False) -> DataFrame:
    """One-row validation report with the first twenty row errors."""
    return reports.inspection(judged(spark, data_dir), require_labels=require_labels)
