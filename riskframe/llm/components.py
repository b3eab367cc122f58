"""Connected components of a graph whose links never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riskframe.llm.common import as_table


def _stars(links: DataFrame) -> DataFrame:
    """Tie every node's neighbours to the smallest of them: first the larger neighbours, then the smaller ones and the node."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    larger = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    least = larger.groupBy("high").agg(F.min("low").alias("least"))
    smaller = larger.join(least, "high").select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("least").alias("low"))
    return smaller.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """From links ``high, low`` with ``high > low`` to rows ``node, component`` for each node but the smallest of its component, which names it.

    Each round points nodes at smaller ones and stores the links left; the
    number of rounds grows with the logarithm of a component's size.
    """

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    current = as_table(links.distinct(), "components")
    before, now = None, state(current)
    while now != before:
        current = as_table(_stars(current), "components")
        before, now = now, state(current)
    return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
