"""Validation summaries over judged rows (see ``operators.validation.judge``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INPUT_ORDER = ("source_file", "line_no")


def validation_report(judged: DataFrame, *, by: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Total, valid, invalid and labelled row counts with a health flag, per ``by`` group.

    ``by=()`` gives one row for the whole input.  healthy means no invalid row
    and at least one valid row.
    """
    counts = judged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("valid")).alias("valid_rows"),
        F.count_if(~F.col("valid")).alias("invalid_rows"),
        F.count_if(F.col("valid") & F.col("is_fraud").isNotNull()).alias("labelled_rows"),
    )
    return counts.withColumn("healthy", (F.col("invalid_rows") == 0) & (F.col("valid_rows") > 0))


def invalid_rate_gate(judged: DataFrame, *, max_invalid_rate: float = 0.01) -> DataFrame:
    """One row: total_rows, invalid_rows, invalid_rate and passed (rate within the limit)."""
    counts = judged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~F.col("valid")).alias("invalid_rows"),
    )
    rate = F.coalesce(F.try_divide(F.col("invalid_rows").cast("double"), F.col("total_rows")), F.lit(0.0))
    return counts.withColumn("invalid_rate", rate).withColumn(
        "passed", (F.col("invalid_rate") <= F.lit(max_invalid_rate)) & (F.col("total_rows") > 0))


def _row_message() -> F.Column:
    return F.format_string("row %d: %s", F.col("line_no"), F.col("error"))


def error_sample(judged: DataFrame, *, limit: int = 20) -> DataFrame:
    """The first ``limit`` invalid rows in input order, numbered from 1.

    Input order is source_file, then line_no.  Spark keeps only the top
    ``limit`` rows per partition before merging, so this never sorts the
    whole table.
    """
    first = (
        judged.filter(~F.col("valid"))
        .select(*INPUT_ORDER, _row_message().alias("message"))
        .orderBy(*INPUT_ORDER, "message")
        .limit(limit)
    )
    w = Window.orderBy(*INPUT_ORDER, "message")
    return first.select(F.row_number().over(w).alias("position"), *INPUT_ORDER, "message")


def rejection_reasons(judged: DataFrame) -> DataFrame:
    """Rows per failure reason, with their share of all input rows.

    Every row contributes one marker entry besides its reasons, so one
    aggregation counts both the reasons and the input rows.
    """
    marker = "\u0000rows"
    entries = F.array_union(F.array(F.lit(marker)), F.when(F.col("valid"), F.array()).otherwise(F.col("reasons")))
    counted = judged.select(F.explode(entries).alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    total = F.max(F.when(F.col("reason") == marker, F.col("rows"))).over(Window.partitionBy())
    return (
        counted.withColumn("share", F.col("rows") / total)
        .filter(F.col("reason") != marker)
        .orderBy(F.desc("rows"), "reason")
    )


def inspection(judged: DataFrame, *, require_labels: bool = False, limit: int = 20) -> DataFrame:
    """One row: total, valid and invalid counts, healthy, and the first row errors.

    With ``require_labels`` valid rows without a label count as invalid and a
    summary entry 'N rows are missing is_fraud' follows the sampled errors.
    The rows are parsed once: a narrow projection (position, verdict, label
    flag, message) is persisted, and the counts and the first errors (a
    per-partition top-k) are both read from it.  A lost block is recomputed
    from its lineage, so the counts stay exact when executors fail.
    """
    from pyspark import StorageLevel

    narrow = judged.select(
        *INPUT_ORDER, "valid", (F.col("valid") & F.col("is_fraud").isNull()).alias("unlabelled"), "error",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = narrow.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("valid")).alias("valid_rows"),
            F.count_if(F.col("unlabelled")).alias("unlabelled"),
        ).first()
        sample = [r["message"] for r in error_sample(narrow, limit=limit).collect()]
    finally:
        narrow.unpersist()
    total, valid, unlabelled = stats["total_rows"], stats["valid_rows"], stats["unlabelled"]
    if require_labels:
        valid -= unlabelled
        if unlabelled:
            sample.append(f"{unlabelled} rows are missing is_fraud")
    invalid = total - valid
    spark = judged.sparkSession
    return spark.createDataFrame(
        [(total, valid, invalid, invalid == 0 and valid > 0, sample)],
        "total_rows bigint, valid_rows bigint, invalid_rows bigint, healthy boolean, errors array<string>",
    )
