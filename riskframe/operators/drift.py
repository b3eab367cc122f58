"""Population stability (PSI) drift between a reference and a current window.

Input is a long table of feature values: ``feature``, ``position`` (1-based
contract position), ``value``, plus optional grouping columns (a segment, an
hour).  ``long_values`` builds it from rows carrying a ``features`` array.

* Edges: the quantiles at 0, 1/bins, ..., 1 of the reference values, by
  linear interpolation between order statistics, rounded to 9 decimals,
  deduplicated; the outer edges become -inf and +inf.  Exact quantiles use
  distinct-value counts and range-partitioned running totals
  (``ranking.running_before``), so no task holds a whole feature; the
  approximate variant uses ``percentile_approx``.
* Bins: left-closed, ``edge_b <= v < edge_(b+1)``.
* Shares: count / window rows, floored at 1e-6, not renormalized.
* PSI: sum over bins of (cur - ref) * ln(cur / ref); 0 without bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import contract
from riskframe.operators.ranking import running_before
from riskframe.sources.storage import shared_root

FLOOR = 1e-6
DECIMALS = 9


def check_thresholds(warn: float, critical: float) -> None:
    """Thresholds must satisfy 0 <= warn < critical."""
    if not (0 <= warn < critical):
        raise ValueError("PSI thresholds must satisfy 0 <= warn < critical")


def long_values(df: DataFrame, *, keep: Sequence[str] = (), names: Sequence[str] = contract.FEATURE_NAMES) -> DataFrame:
    """One row per input row and feature: keep..., feature, position, value (rounded to 9 decimals)."""
    entries = F.array(*[
        F.struct(F.lit(n).alias("feature"), F.lit(i + 1).alias("position"), F.col("features")[i].alias("value"))
        for i, n in enumerate(names)
    ])
    return df.select(*keep, F.inline(entries)).withColumn("value", F.round(F.col("value"), DECIMALS))


def quantile_edges(reference: DataFrame, *, by: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """Exact quantile bin edges per feature (and ``by`` group) from a long value table.

    Null values are ignored.  Returns by..., feature, position, edge_index, edge.
    """
    keys = [*by, "feature", "position"]
    counted = reference.filter(F.col("value").isNotNull()).groupBy(*keys, "value").agg(
        F.count(F.lit(1)).alias("cnt"))
    return edges_from_counts(counted, by=by, bins=bins)


def edges_from_counts(counted: DataFrame, *, by: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """Exact quantile bin edges from distinct-value counts (by..., feature, position, value, cnt).

    The quantile at p interpolates linearly between the order statistics at
    positions floor((n - 1) p) and the next one.  Positions of distinct
    values come from range-partitioned running totals, so no task holds a
    whole feature; only the values at the 22 wanted positions are kept.
    """
    keys = [*by, "feature", "position"]
    counted = counted.filter(F.col("value").isNotNull())
    totals = counted.groupBy(*keys).agg(F.sum("cnt").alias("n"))
    probs = [i / bins for i in range(bins + 1)]
    targets = totals.select(*keys, F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("q", "p"), "n")
    targets = targets.withColumns({"pos": (F.col("n") - 1).cast("double") * F.col("p")})
    targets = targets.withColumns({"lo": F.floor("pos").cast("long")})
    targets = targets.withColumns({
        "hi": F.least(F.col("lo") + 1, F.col("n") - 1),
        "frac": F.col("pos") - F.col("lo"),
    })
    wanted = checkpointed(targets.groupBy(*keys).agg(
        F.array_distinct(F.flatten(F.collect_list(F.array("lo", "hi")))).alias("ranks")))
    ranked = running_before(counted, by=keys, order=["value"], values={"_cnt": F.col("cnt")})
    hits = ranked.join(wanted, keys, "inner").select(
        *keys, "value",
        F.explode(F.filter("ranks", lambda r: (r >= F.col("_cnt_before")) & (r < F.col("_cnt_before") + F.col("_cnt")))).alias("rank"),
    )
    lo_v = hits.select(*keys, F.col("rank").alias("lo"), F.col("value").alias("v_lo"))
    hi_v = hits.select(*keys, F.col("rank").alias("hi"), F.col("value").alias("v_hi"))
    quantiles = (
        targets.join(lo_v, [*keys, "lo"]).join(hi_v, [*keys, "hi"])
        .select(*keys, "q", F.round(F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac"), DECIMALS).alias("quantile"))
    )
    return _edges_from_quantiles(quantiles, keys)


def approx_quantile_edges(reference: DataFrame, *, by: Sequence[str] = (), bins: int = 10, accuracy: int = 10_000) -> DataFrame:
    """Bin edges from ``percentile_approx``: each edge is a sample value whose rank
    is within about n / ``accuracy`` of the exact quantile's rank.  Same output as
    ``quantile_edges``; memory per feature is bounded by ``accuracy``."""
    keys = [*by, "feature", "position"]
    probs = F.array(*[F.lit(i / bins) for i in range(bins + 1)])
    approx = reference.filter(F.col("value").isNotNull()).groupBy(*keys).agg(
        F.percentile_approx("value", probs, accuracy).alias("qs"))
    quantiles = approx.select(*keys, F.posexplode("qs").alias("q", "quantile")).withColumn(
        "quantile", F.round("quantile", DECIMALS))
    return _edges_from_quantiles(quantiles, keys)


def _edges_from_quantiles(quantiles: DataFrame, keys: list[str]) -> DataFrame:
    distinct = quantiles.groupBy(*keys).agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("qs"))
    k = F.size("qs")
    edges = F.transform(
        "qs",
        lambda e, i: F.when((k >= 2) & (i == 0), F.lit(float("-inf")))
        .when((k >= 2) & (i == k - 1), F.lit(float("inf")))
        .otherwise(e),
    )
    return distinct.select(*keys, F.posexplode(edges).alias("edge_index", "edge"))


def bin_grid(edges: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """Every bin of every feature: by..., feature, position, bin, lower, upper, inner (array of inner edges)."""
    keys = [*by, "feature", "position"]
    arrays = edges.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("edge_index", "edge"))).alias("e"))
    arrays = arrays.withColumn("e", F.transform("e", lambda s: s["edge"]))
    k = F.size("e")
    bins = arrays.filter(k >= 2).select(
        *keys, "e", F.explode(F.sequence(F.lit(0), k - 2)).alias("bin"))
    return bins.select(
        *keys, "bin",
        F.element_at("e", F.col("bin") + 1).alias("lower"),
        F.element_at("e", F.col("bin") + 2).alias("upper"),
        F.slice("e", 2, k - 2).alias("inner"),
    )


def share(count: Column, rows: Column) -> Column:
    """count / rows floored at 1e-6."""
    return F.greatest(count.cast("double") / rows.cast("double"), F.lit(FLOOR))


def psi_term(cur: Column, ref: Column) -> Column:
    return (cur - ref) * F.log(cur / ref)


def attach(df: DataFrame, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join per-group totals onto rows; with no ``by`` the totals are one row, joined on a constant key."""
    if by:
        return df.join(totals, list(by), "inner")
    key = "_whole_input"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(totals.withColumn(key, F.lit(1))), key, "inner").drop(key)


def status(psi: Column, warn: float = contract.PSI_WARNING, critical: float = contract.PSI_CRITICAL) -> Column:
    """'critical' when psi >= critical, else 'warning' when psi >= warn, else 'stable'."""
    return (F.when(psi >= critical, F.lit("critical")).when(psi >= warn, F.lit("warning")).otherwise(F.lit("stable")))


def worst(status_col: Column, over: Window) -> Column:
    """Worst status (critical > warning > stable) over a window."""
    rank = F.when(status_col == "critical", 2).when(status_col == "warning", 1).otherwise(0)
    top = F.max(rank).over(over)
    return F.when(top == 2, F.lit("critical")).when(top == 1, F.lit("warning")).otherwise(F.lit("stable"))


def window_rows(df: DataFrame, *, by: Sequence[str] = (), name: str = "window") -> DataFrame:
    """Row count per ``by`` group, as column ``rows``.

    Without ``by`` the result is one row, and an empty window fails the job
    when the count is evaluated.
    """
    if by:
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))
    n = F.count(F.lit(1))
    return df.agg(F.when(n == 0, F.raise_error(F.lit(f"the {name} is empty"))).otherwise(n).alias("rows"))


REFERENCE = "reference"
CURRENT = "current"


def value_counts(rows: DataFrame, *, window: Column, by: Sequence[str] = (),
                 names: Sequence[str] = contract.FEATURE_NAMES) -> DataFrame:
    """Distinct-value counts of every feature per window and ``by`` group.

    One pass over ``rows`` (which carry a ``features`` array): rows are
    tagged with ``window`` (rows tagged null are left out), unpivoted to one
    value per feature, rounded to 9 decimals and counted.  The counts are
    partially aggregated before the shuffle, and their size is bounded by the
    number of distinct values, not by the number of rows.  Null values are
    counted too (they stay in the window totals).  Returns by..., window,
    feature, position, value, cnt.
    """
    tagged = rows.select(*by, window.alias("window"), "features").filter(F.col("window").isNotNull())
    long = long_values(tagged, keep=[*by, "window"], names=names)
    return long.groupBy(*by, "window", "feature", "position", "value").agg(F.count(F.lit(1)).alias("cnt"))


def window_totals(counts: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """Rows per window and ``by`` group (every row holds one value of feature 1): by..., window, rows."""
    return counts.filter(F.col("position") == 1).groupBy(*by, "window").agg(F.sum("cnt").alias("rows"))


def binned_counts(counts: DataFrame, edges: DataFrame, *, by: Sequence[str] = (),
                  edge_by: Sequence[str] | None = None) -> DataFrame:
    """Counts per window, ``by`` group, feature and bin: each distinct value is binned once.

    ``edge_by`` names the grouping of the edges (default ``by``).  Edges hold
    at most bins + 1 values per feature and group, but the number of groups
    comes from the data, so adaptive execution chooses how to join them.
    """
    edge_by = list(by if edge_by is None else edge_by)
    edge_keys = [*edge_by, "feature", "position"]
    inner = bin_grid(edges, by=edge_by).select(*edge_keys, "inner").dropDuplicates(edge_keys)
    joined = counts.filter(F.col("value").isNotNull()).join(inner, edge_keys, "inner")
    binned = joined.withColumn("bin", F.size(F.filter("inner", lambda e: e <= F.col("value"))))
    return binned.groupBy(*by, "window", "feature", "position", "bin").agg(F.sum("cnt").alias("cnt"))


def shares_from_counts(counts: DataFrame, edges: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """Every bin with both windows' counts and floored shares (see ``bin_shares``)."""
    keys = [*by, "feature", "position"]
    grid = bin_grid(edges, by=by).drop("inner")
    binned = binned_counts(counts, edges, by=by)
    pivoted = binned.groupBy(*keys, "bin").agg(
        F.sum(F.when(F.col("window") == REFERENCE, F.col("cnt"))).alias("reference_count"),
        F.sum(F.when(F.col("window") == CURRENT, F.col("cnt"))).alias("current_count"),
    )
    totals = window_totals(counts, by=by).groupBy(*by).agg(
        F.sum(F.when(F.col("window") == REFERENCE, F.col("rows"))).alias("_ref_rows"),
        F.sum(F.when(F.col("window") == CURRENT, F.col("rows"))).alias("_cur_rows"),
    )
    out = attach(grid.join(pivoted, [*keys, "bin"], "left"), totals, by).fillna(0, ["reference_count", "current_count"])
    return out.select(
        *keys, "bin", "lower", "upper",
        F.col("reference_count").cast("long").alias("reference_count"),
        F.col("current_count").cast("long").alias("current_count"),
        share(F.col("reference_count"), F.col("_ref_rows")).alias("reference_share"),
        share(F.col("current_count"), F.col("_cur_rows")).alias("current_share"),
        F.col("_ref_rows").alias("reference_rows"), F.col("_cur_rows").alias("current_rows"),
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize a small intermediate table that several steps reuse."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def drift_between(rows: DataFrame, window: Column, *, by: Sequence[str] = (), bins: int = 10,
                  warn: float = contract.PSI_WARNING, critical: float = contract.PSI_CRITICAL,
                  names: Sequence[str] = contract.FEATURE_NAMES) -> DataFrame:
    """PSI and status per feature (and ``by`` group) between the reference and current windows.

    ``window`` tags each row 'reference', 'current' or null.  The rows are
    scanned once into distinct-value counts; edges, bins and shares are then
    computed from the counts.  Groups missing from either window give no
    rows; an empty window (without ``by``) fails the job.  Returns by...,
    feature, position, psi (unrounded), status, reference_rows, current_rows.
    """
    counts = checkpointed(value_counts(rows, window=window, by=by, names=names))
    return drift_from_counts(counts, by=by, bins=bins, warn=warn, critical=critical)


def drift_from_counts(counts: DataFrame, *, by: Sequence[str] = (), bins: int = 10,
                      warn: float = contract.PSI_WARNING, critical: float = contract.PSI_CRITICAL) -> DataFrame:
    """``drift_between`` on a table of ``value_counts`` (rows of other windows are ignored)."""
    check_thresholds(warn, critical)
    counts = counts.filter(F.col("window").isin(REFERENCE, CURRENT))
    totals = window_totals(counts, by=by).groupBy(*by).agg(
        F.sum(F.when(F.col("window") == REFERENCE, F.col("rows"))).alias("reference_rows"),
        F.sum(F.when(F.col("window") == CURRENT, F.col("rows"))).alias("current_rows"),
    )
    if not by:
        totals = _check_nonempty(totals)
    else:
        totals = totals.filter(F.col("reference_rows").isNotNull() & F.col("current_rows").isNotNull())
    reference = counts.filter(F.col("window") == REFERENCE)
    edges = checkpointed(edges_from_counts(reference, by=by, bins=bins))
    shares = shares_from_counts(counts, edges, by=by)
    keys = [*by, "feature", "position"]
    sums = shares.groupBy(*keys).agg(F.sum(psi_term(F.col("current_share"), F.col("reference_share"))).alias("psi"))
    features = edges.select(*keys).dropDuplicates()
    psi = features.join(sums, keys, "left").fillna(0.0, ["psi"])
    out = psi.join(totals, list(by), "inner") if by else attach(psi, totals)
    return out.withColumn("status", status(F.col("psi"), warn, critical))


def _check_nonempty(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.when(F.coalesce(F.col("reference_rows"), F.lit(0)) == 0, F.raise_error(F.lit("the reference window is empty")))
        .otherwise(F.col("reference_rows")).alias("reference_rows"),
        F.when(F.coalesce(F.col("current_rows"), F.lit(0)) == 0, F.raise_error(F.lit("the current window is empty")))
        .otherwise(F.col("current_rows")).alias("current_rows"),
    )


def feature_drift(
    reference_rows_df: DataFrame, current_rows_df: DataFrame, *, by: Sequence[str] = (), bins: int = 10,
    warn: float = contract.PSI_WARNING, critical: float = contract.PSI_CRITICAL,
) -> DataFrame:
    """PSI and status between two DataFrames of feature rows (see ``drift_between``)."""
    cols = [*by, "features"]
    both = reference_rows_df.select(*cols, F.lit(REFERENCE).alias("_w")).unionByName(
        current_rows_df.select(*cols, F.lit(CURRENT).alias("_w")))
    return drift_between(both, F.col("_w"), by=by, bins=bins, warn=warn, critical=critical)
