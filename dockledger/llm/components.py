"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.config import saved


def _hook(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them.

    ``edges`` has node > other.  With ``smaller_only`` a node looks at its smaller neighbours and is
    linked itself; otherwise it looks at all neighbours and links the larger ones.
    """
    seen = edges if smaller_only else edges.union(edges.select("other", "node"))
    least = seen.groupBy("node").agg(F.min("other").alias("least"))
    pairs = seen.join(least.select("node", F.least("node", "least").alias("root")), "node")
    if smaller_only:
        linked = pairs.select(F.col("other").alias("node"), "root").union(least.select("node", "least"))
    else:
        linked = pairs.filter("other > node").select(F.col("other").alias("node"), "root")
    return linked.filter("node != root").distinct().toDF("node", "other")


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that is not the smallest of its component.

    ``edges`` has the columns node and other; loops, repeats and nulls do no harm.  The two hooking
    steps are repeated until every node is linked to its component's smallest node and to no other.
    Each round is stored; only its row count and a checksum reach the driver.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())

    ordered = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    now = saved(ordered.filter("node != other").distinct(), "component-edges")
    before = state(now)
    while before[0]:
        now = saved(_hook(_hook(now, smaller_only=False), smaller_only=True), "component-edges")
        after = state(now)
        if after == before:
            break
        before = after
    return now.toDF("node", "root")
