"""Approximate reports: distinct counts with HyperLogLog++ and quantiles with a sketch.

Both are mergeable aggregates, so they combine map-side and never gather a
group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.operators.checks import distinct_submissions


# Relative standard deviation of the HyperLogLog++ sketches; well inside a 5% bound.
HLL_RSD = 0.01
# Percentile sketch accuracy: rank error at most about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Below this many distinct values a group's count is made exact.
EXACT_BELOW = 100


def approx_distinct_references_by_customer(submissions: DataFrame) -> DataFrame:
    """Per customer value and month: estimated distinct references (exact under 100) and submissions."""
    s = distinct_submissions(submissions, "submission_id", "submitted_at", "customer", "reference_number").select(
        "customer", F.trunc("submitted_at", "month").alias("month"), "reference_number"
    )
    est = s.groupBy("customer", "month").agg(
        F.approx_count_distinct("reference_number", HLL_RSD).alias("_est"), F.count(F.lit(1)).alias("n_submissions")
    )
    # Groups whose estimate is small get an exact count; their sets are small by construction.
    small_groups = est.where(F.col("_est") < 2 * EXACT_BELOW).select("customer", "month")
    exact = (
        s.join(small_groups, [s["customer"].eqNullSafe(small_groups["customer"]), s["month"] == small_groups["month"]], "left_semi")
        .groupBy("customer", "month")
        .agg(F.countDistinct("reference_number").alias("_exact"))
    )
    cond = [est["customer"].eqNullSafe(exact["customer"]), est["month"] == exact["month"]]
    return est.join(exact, cond, "left").select(
        est["customer"], est["month"], F.coalesce(exact["_exact"], est["_est"]).cast("bigint").alias("approx_refs"),
        est["n_submissions"],
    )


def approx_quantity_quantiles_by_fee(ledger: DataFrame) -> DataFrame:
    """Per department and fee: line count and approximate p50, p90, p99 of quantity."""
    return ledger.groupBy("department", "fee_type").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("quantity", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    ).select(
        "department",
        "fee_type",
        "n_lines",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_daily_active_customers(ledger: DataFrame) -> DataFrame:
    """Per calendar day: estimated distinct customers and exact line count."""
    return ledger.groupBy(F.to_date("submitted_at").alias("day")).agg(
        F.approx_count_distinct("customer", HLL_RSD).alias("approx_customers"), F.count(F.lit(1)).alias("n_lines")
    )
