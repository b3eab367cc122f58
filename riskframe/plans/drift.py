"""Drift jobs over stored events and landed transactions.

Default windows are those of the monthly monitoring run: the reference
window is the first half of March 2026 and the current window the rest of
the month.  Every job takes its windows as arguments.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import contract
from riskframe.functions.parsing import utc_hour_start
from riskframe.operators import drift as D
from riskframe.operators import storage as ST
from riskframe.operators.features import stored_features, with_features
from riskframe.plans.validation import judged
from riskframe.sources import storage
from riskframe.sources.tables import read_table, use_utc

UTC = timezone.utc
REFERENCE_WINDOW = (datetime(2026, 3, 1, tzinfo=UTC), datetime(2026, 3, 16, tzinfo=UTC))
CURRENT_WINDOW = (datetime(2026, 3, 16, tzinfo=UTC), datetime(2026, 4, 1, tzinfo=UTC))
CATEGORICAL_COLUMNS = ("currency", "merchant_category", "country", "is_new_device")


def _in(window: tuple[datetime, datetime], col: str = "event_time"):
    return (F.col(col) >= F.lit(window[0])) & (F.col(col) < F.lit(window[1]))


def _tag(reference: tuple, current: tuple):
    """'reference', 'current' or null for each row, by event_time."""
    return F.when(_in(reference), F.lit(D.REFERENCE)).when(_in(current), F.lit(D.CURRENT))


def events_within(spark: SparkSession, data_dir: str, *windows: tuple) -> DataFrame:
    """Stored events of the time windows (distinct rows that keep the stored checks); an end of None leaves a window open.

    The bounds are plain comparisons before the rows are deduplicated, so they
    reach the scan and nothing outside the windows is read.
    """
    use_utc(spark)
    inside = F.lit(False)
    for start, end in windows:
        inside = inside | (_in((start, end)) if end else F.col("event_time") >= F.lit(start))
    return ST.stored_events(read_table(spark, data_dir, "transaction_events").where(inside))


def stored_rows(spark: SparkSession, data_dir: str, *windows: tuple) -> DataFrame:
    """Feature rows of the stored events within the time windows."""
    return stored_features(events_within(spark, data_dir, *windows))


def _reference_counts(spark, data_dir, reference):
    rows = stored_rows(spark, data_dir, reference)
    counts = D.checkpointed(D.value_counts(rows, window=F.when(_in(reference), F.lit(D.REFERENCE))))
    if counts.filter(F.col("position") == 1).limit(1).count() == 0:
        raise ValueError("the reference window is empty")
    return counts


def quantile_bins(spark: SparkSession, data_dir: str, reference: tuple = REFERENCE_WINDOW, bins: int = 10) -> DataFrame:
    """Exact quantile edges of each feature over the reference window."""
    edges = D.edges_from_counts(_reference_counts(spark, data_dir, reference), bins=bins)
    return edges.select("feature", F.col("edge_index").cast("int"), "edge")


def approx_quantile_bins(spark: SparkSession, data_dir: str, reference: tuple = REFERENCE_WINDOW, bins: int = 10,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate quantile edges (rank error about n / accuracy) over the reference window.

    Memory per feature is bounded by ``accuracy`` however large the window.
    """
    ref = stored_rows(spark, data_dir, reference)
    D.window_rows(ref, name="reference window").first()
    edges = D.approx_quantile_edges(D.long_values(ref), bins=bins, accuracy=accuracy)
    return edges.select("feature", F.col("edge_index").cast("int"), "edge")


def bin_shares(spark: SparkSession, data_dir: str, reference: tuple = REFERENCE_WINDOW,
               current: tuple = CURRENT_WINDOW, bins: int = 10) -> DataFrame:
    """Counts and floored shares of both windows in each feature's bins."""
    rows = stored_rows(spark, data_dir, reference, current)
    counts = D.checkpointed(D.value_counts(rows, window=_tag(reference, current)))
    edges = D.edges_from_counts(counts.filter(F.col("window") == D.REFERENCE), bins=bins)
    shares = D.shares_from_counts(counts, edges)
    return shares.select("feature", F.col("bin").cast("int"), "lower", "upper", "reference_count", "current_count",
                         "reference_share", "current_share")


def psi(spark: SparkSession, data_dir: str, reference: tuple = REFERENCE_WINDOW,
        current: tuple = CURRENT_WINDOW, bins: int = 10) -> DataFrame:
    """PSI of each feature between the two windows."""
    out = D.drift_between(stored_rows(spark, data_dir, reference, current), _tag(reference, current), bins=bins)
    return out.select("feature", "psi")


def drift_status(spark: SparkSession, data_dir: str, warn: float = contract.PSI_WARNING,
                 critical: float = contract.PSI_CRITICAL, reference: tuple = REFERENCE_WINDOW,
                 current: tuple = CURRENT_WINDOW) -> DataFrame:
    """PSI and status of each feature."""
    out = D.drift_between(stored_rows(spark, data_dir, reference, current), _tag(reference, current), warn=warn, critical=critical)
    return out.select("feature", "psi", "status")


def report_rows(drift: DataFrame, *, by: tuple[str, ...] = ()) -> DataFrame:
    """Round PSI to 6 decimals and add the worst status over the features."""
    return drift.withColumns({
        "psi": F.round("psi", 6),
        "overall_status": D.worst(F.col("status"), Window.partitionBy(*by)),
    })


def drift_report(spark: SparkSession, data_dir: str, warn: float = contract.PSI_WARNING,
                 critical: float = contract.PSI_CRITICAL, reference: tuple = REFERENCE_WINDOW,
                 current: tuple = CURRENT_WINDOW, output: str | None = None) -> DataFrame:
    """Drift report of stored events; also written as one nested JSON document.

    ``output`` is a new folder to write to, by default a run folder.
    """
    drift = D.drift_between(stored_rows(spark, data_dir, reference, current), _tag(reference, current), warn=warn, critical=critical)
    rows = report_rows(drift).select(
        "feature", F.col("position").cast("int"), "psi", "status", "reference_rows", "current_rows", "overall_status",
    ).orderBy("position")
    folder = output or storage.run_folder(spark, "drift_report")
    rows.write.parquet(f"{folder}/rows")
    written = spark.read.parquet(f"{folder}/rows").orderBy("position")
    write_report(written, f"{folder}/report")
    return written


def write_report(rows: DataFrame, path: str) -> None:
    """Write the nested drift report: row counts, overall status and (name, psi, status) sorted by name."""
    nested = rows.groupBy("reference_rows", "current_rows", "overall_status").agg(
        F.sort_array(F.collect_list(F.struct(F.col("feature").alias("name"), "psi", "status"))).alias("features"))
    nested.coalesce(1).write.json(path)


def segment_drift(spark: SparkSession, data_dir: str, segment_by: str = "merchant_category",
                  warn: float = contract.PSI_WARNING, critical: float = contract.PSI_CRITICAL,
                  reference: tuple = REFERENCE_WINDOW, current: tuple = CURRENT_WINDOW) -> DataFrame:
    """PSI and status of each feature within each segment (edges from the segment's own reference rows)."""
    if segment_by not in ("merchant_category", "country"):
        raise ValueError("segment_by must be 'merchant_category' or 'country'")
    events = events_within(spark, data_dir, reference, current)
    rows = with_features(events.withColumn("amount", F.col("amount").cast("double"))).withColumn(
        "segment", F.col(segment_by))
    out = D.drift_between(rows, _tag(reference, current), by=("segment",), warn=warn, critical=critical)
    return out.select("segment", "feature", F.round("psi", 6).alias("psi"), "status", "reference_rows", "current_rows")


def hourly_drift(spark: SparkSession, data_dir: str, warn: float = contract.PSI_WARNING,
                 critical: float = contract.PSI_CRITICAL, reference: tuple = REFERENCE_WINDOW,
                 bins: int = 10) -> DataFrame:
    """Each UTC hour from the end of the reference window on, against the reference window.

    One pass counts distinct values per hour and feature.  PSI over empty
    current bins is the same for every hour, so it is computed once per
    feature from the reference shares (``z``); each hour adds the correction
    of its non-empty bins.  No hour x bin grid is built.
    """
    D.check_thresholds(warn, critical)
    rows = stored_rows(spark, data_dir, reference, (reference[1], None)).withColumn(
        "hour_start", F.when(F.col("event_time") >= F.lit(reference[1]), utc_hour_start(F.col("event_time"))))
    window = F.when(_in(reference), F.lit(D.REFERENCE)).when(F.col("hour_start").isNotNull(), F.lit(D.CURRENT))
    counts = D.checkpointed(D.value_counts(rows, window=window, by=("hour_start",)))
    ref_counts = counts.filter(F.col("window") == D.REFERENCE).drop("hour_start")
    cur_counts = counts.filter(F.col("window") == D.CURRENT)
    edges = D.edges_from_counts(ref_counts, bins=bins)
    ref_n = ref_counts.filter(F.col("position") == 1).agg(F.sum("cnt").alias("rows"))
    if ref_n.first()["rows"] is None:
        raise ValueError("the reference window is empty")
    grid = D.bin_grid(edges).drop("inner")
    ref_binned = D.binned_counts(ref_counts, edges).select("feature", "position", "bin", F.col("cnt").alias("rc"))
    ref_shares = D.attach(grid.join(ref_binned, ["feature", "position", "bin"], "left").fillna(0, ["rc"]),
                          ref_n.withColumnRenamed("rows", "_n"))
    ref_shares = ref_shares.select("feature", "position", "bin", D.share(F.col("rc"), F.col("_n")).alias("r"))
    z = ref_shares.groupBy("feature", "position").agg(F.sum(D.psi_term(F.lit(D.FLOOR), F.col("r"))).alias("z"))
    features = edges.select("feature", "position").dropDuplicates()
    hours = D.window_totals(cur_counts, by=("hour_start",)).select("hour_start", F.col("rows").alias("current_rows"))
    cur_binned = D.binned_counts(cur_counts, edges, by=("hour_start",), edge_by=())
    # ref_shares has at most 26 features x bins rows whatever the data size, so it is broadcast.
    corrections = (
        cur_binned.join(hours, "hour_start").join(F.broadcast(ref_shares), ["feature", "position", "bin"])
        .withColumn("c", D.share(F.col("cnt"), F.col("current_rows")))
        .groupBy("hour_start", "feature", "position")
        .agg(F.sum(D.psi_term(F.col("c"), F.col("r")) - D.psi_term(F.lit(D.FLOOR), F.col("r"))).alias("delta"))
    )
    per_feature = _hour_features(hours, features.join(z, ["feature", "position"], "left"))
    psi = per_feature.join(corrections, ["hour_start", "feature", "position"], "left").withColumn(
        "psi", F.coalesce(F.col("z"), F.lit(0.0)) + F.coalesce(F.col("delta"), F.lit(0.0)))
    psi = psi.withColumn("status", D.status(F.col("psi"), warn, critical))
    best = F.max_by(F.struct("psi", "feature"), F.struct(F.col("psi"), -F.col("position")))
    out = psi.groupBy("hour_start", "current_rows").agg(
        F.max("psi").alias("max_psi"),
        best.alias("_best"),
        F.count_if(F.col("status") == "critical").cast("int").alias("critical_features"),
        F.max(F.when(F.col("status") == "critical", 2).when(F.col("status") == "warning", 1).otherwise(0)).alias("_w"),
    )
    return out.select(
        "hour_start", "current_rows", "max_psi", F.col("_best.feature").alias("worst_feature"), "critical_features",
        F.when(F.col("_w") == 2, "critical").when(F.col("_w") == 1, "warning").otherwise("stable").alias("overall_status"),
    ).orderBy("hour_start")


def _hour_features(hours: DataFrame, features: DataFrame) -> DataFrame:
    """Every (hour, feature) pair: the feature list (26 rows) is repeated into each hour row."""
    listed = features.agg(F.collect_list(F.struct("feature", "position", "z")).alias("_f"))
    return D.attach(hours, listed).select("hour_start", "current_rows", F.inline("_f"))


def categorical_drift(spark: SparkSession, data_dir: str, warn: float = contract.PSI_WARNING,
                      critical: float = contract.PSI_CRITICAL, reference: tuple = REFERENCE_WINDOW,
                      current: tuple = CURRENT_WINDOW) -> DataFrame:
    """PSI of categorical columns with one bin per stored value (null is its own value)."""
    D.check_thresholds(warn, critical)
    use_utc(spark)
    events = read_table(spark, data_dir, "transaction_events").where(_in(reference) | _in(current))
    tagged = events.select(
        F.when(_in(reference), F.lit("reference")).when(_in(current), F.lit("current")).alias("window"),
        *[F.col(c).cast("string").alias(c) for c in CATEGORICAL_COLUMNS],
    ).filter(F.col("window").isNotNull())
    long = tagged.select("window", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORICAL_COLUMNS])))
    counts = long.groupBy("column", "value").agg(
        F.count_if(F.col("window") == "reference").alias("rc"), F.count_if(F.col("window") == "current").alias("cc"))
    totals = tagged.agg(
        F.count_if(F.col("window") == "reference").alias("rn"), F.count_if(F.col("window") == "current").alias("cn"))
    totals = totals.select(
        F.when(F.col("rn") == 0, F.raise_error(F.lit("the reference window is empty"))).otherwise(F.col("rn")).alias("rn"),
        F.when(F.col("cn") == 0, F.raise_error(F.lit("the current window is empty"))).otherwise(F.col("cn")).alias("cn"),
    )
    shares = D.attach(counts, totals).withColumns({
        "r": D.share(F.col("rc"), F.col("rn")), "c": D.share(F.col("cc"), F.col("cn"))})
    out = shares.groupBy("column").agg(
        F.count(F.lit(1)).cast("int").alias("values"), F.sum(D.psi_term(F.col("c"), F.col("r"))).alias("psi"))
    return out.withColumn("status", D.status(F.col("psi"), warn, critical))


def drift_monitor(spark: SparkSession, data_dir: str, warn: float = contract.PSI_WARNING,
                  critical: float = contract.PSI_CRITICAL, reference: tuple = REFERENCE_WINDOW,
                  current: tuple = CURRENT_WINDOW, strict: bool = False, fail_on_critical: bool = False,
                  output: str | None = None) -> DataFrame:
    """Drift of landed transactions between two windows of parsed event time.

    Rows invalid per the contract are excluded and counted in the written
    report (``strict`` fails instead).  The nested report is written as JSON
    with a ``failed`` flag set when the overall status is critical;
    ``fail_on_critical`` also raises in that case.  ``output`` is a new folder
    to write to, by default a run folder.
    """
    D.check_thresholds(warn, critical)
    rows = judged(spark, data_dir)
    if strict:
        invalid = rows.agg(F.count_if(~F.col("valid")).alias("n")).first()["n"]
        if invalid:
            raise ValueError(f"{invalid} landed rows are invalid")
    tagged = with_features(rows.select(*[c for c in rows.columns if c != "features"]))
    window = F.when(~F.col("valid"), F.lit("invalid")).otherwise(_tag(reference, current))
    counts = D.checkpointed(D.value_counts(tagged, window=window))
    invalid = counts.filter((F.col("window") == "invalid") & (F.col("position") == 1)).agg(F.sum("cnt")).first()[0] or 0
    drift = D.drift_from_counts(counts, warn=warn, critical=critical)
    out = report_rows(drift).select(
        "feature", "psi", "status", "reference_rows", "current_rows", "overall_status", "position",
    ).orderBy("position").drop("position")
    folder = output or storage.run_folder(spark, "drift_monitor")
    out.write.parquet(f"{folder}/rows")
    out = spark.read.parquet(f"{folder}/rows")
    write_report(out, f"{folder}/report")
    overall = out.select("overall_status").first()
    failed = overall is not None and overall["overall_status"] == "critical"
    spark.createDataFrame([(json.dumps({"invalid_rows": invalid, "failed": failed}),)], "summary string") \
        .coalesce(1).write.text(f"{folder}/summary")
    if failed and fail_on_critical:
        raise RuntimeError("critical drift")
    return out
