"""Exact running totals over a global order, without one task per group.

A window such as ``sum(x) over (partition by g order by k)`` sends every row
of a group to one task; with a hot group (a third of all rows) that task
holds a third of the data.  ``running_before`` gives the same result from
range partitions instead:

1. ``repartitionByRange`` on the full order splits hot groups and hot keys
   across many partitions, each a contiguous slice of the order.  The
   slices are checkpointed to the shared checkpoint folder, so the per-row
   and per-slice steps below read the same slice of every row (and a lost
   executor recomputes from the checkpoint, not from the range sampling).
2. A window per (range partition, group) gives the total of all earlier rows
   within the slice.
3. Per-slice totals (one row per slice and group: a small table) give, by a
   second small window, the total of all earlier slices of the group.
4. The two are added.

This is the building block for exact quantiles and rank-sum AUC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe.sources.storage import shared_root

PART = "_range_part"


def running_before(
    df: DataFrame,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    values: dict[str, Column],
    parts: int | None = None,
    largest: bool = False,
) -> DataFrame:
    """Add ``<name>_before``: the sum of each value over all rows earlier in the order.

    Rows are ordered by ``order`` within each ``by`` group; ``order`` must be
    a total order for ties to be resolved deterministically.  Each value
    column is also kept as ``<name>``.  With ``largest`` it is the largest
    earlier value instead of the sum, and null where there is none.  Without
    ``parts`` Spark merges small slices, so a short table makes few files.
    """
    total = F.max if largest else F.sum

    def so_far(column: str, window: WindowSpec) -> Column:
        return total(column).over(window) if largest else F.coalesce(total(column).over(window), F.lit(0))

    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    keyed = df.withColumns(values)
    ranged = keyed.repartitionByRange(*([parts] if parts else []), *[F.col(b) for b in by], *order_cols)
    ranged = ranged.withColumn(PART, F.spark_partition_id())
    shared_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    in_slice = Window.partitionBy(PART, *by).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({
        f"{name}_local": so_far(name, in_slice) for name in values
    })
    slice_totals = ranged.groupBy(PART, *by).agg(*[total(name).alias(f"{name}_slice") for name in values])
    earlier = Window.partitionBy(*by).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        PART, *by, *[so_far(f"{name}_slice", earlier).alias(f"{name}_offset") for name in values]
    )
    joined = local.join(offsets, [PART, *by], "inner")
    return joined.withColumns({
        f"{name}_before": F.greatest(f"{name}_local", f"{name}_offset") if largest else F.col(f"{name}_local") + F.col(f"{name}_offset") for name in values
    }).drop(PART, *[f"{n}_local" for n in values], *[f"{n}_offset" for n in values])


def rank_auc(
    pairs: DataFrame,
    *,
    score: str = "score",
    label: str = "label",
    tie_order: Sequence[str] = ("transaction_id", "request_id"),
    by: Sequence[str] = (),
    ties: str = "ordinal",
    parts: int | None = None,
) -> DataFrame:
    """Exact rank-sum AUC per ``by`` group.

    With ``ties='ordinal'`` rows are ranked 1..n by score, ties ordered by
    ``tie_order``; with ``ties='average'`` tied rows share their mean rank.
    AUC = (sum of positive ranks - P(P+1)/2) / (P * N), which equals the
    share of (positive, negative) pairs where the negative ranks lower; it is
    0.5 when a class is absent.  Returns by..., pairs, positives, negatives,
    roc_auc.  Labels must be 0 or 1.
    """
    base = pairs.select(*by, F.col(score).cast("double").alias("_s"), *tie_order,
                        F.col(label).cast("int").alias("_y"))
    if ties == "ordinal":
        ranked = running_before(
            base, by=by, order=["_s", *tie_order], parts=parts,
            values={"_neg": (1 - F.col("_y")).cast("long")},
        )
        wins = F.col("_y") * F.col("_neg_before").cast("double")
        stats = ranked.groupBy(*by).agg(
            F.count(F.lit(1)).alias("pairs"),
            F.sum("_y").cast("long").alias("positives"),
            F.sum(wins).alias("_wins"),
        )
    elif ties == "average":
        grouped = base.groupBy(*by, "_s").agg(
            F.sum("_y").cast("long").alias("_pos"), F.sum(1 - F.col("_y")).cast("long").alias("_neg_here"))
        ranked = running_before(grouped, by=by, order=["_s"], parts=parts, values={"_neg": F.col("_neg_here")})
        wins = F.col("_pos") * (F.col("_neg_before").cast("double") + 0.5 * F.col("_neg_here"))
        stats = ranked.groupBy(*by).agg(
            F.sum(F.col("_pos") + F.col("_neg_here")).cast("long").alias("pairs"),
            F.sum("_pos").cast("long").alias("positives"),
            F.sum(wins).alias("_wins"),
        )
    else:
        raise ValueError("ties must be 'ordinal' or 'average'")
    negatives = F.col("pairs") - F.col("positives")
    auc = F.when((F.col("positives") == 0) | (negatives == 0), F.lit(0.5)).otherwise(
        F.col("_wins") / (F.col("positives").cast("double") * negatives.cast("double")))
    return stats.select(*by, "pairs", "positives", negatives.alias("negatives"), auc.alias("roc_auc"))
