"""Reports over the stored ledger: billing totals, volumes, rankings and lookups.

All are partial-then-final aggregations over one ledger scan, so a customer or
fee holding a large share of the rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockledger.config import small
from dockledger.functions.text import py_strip
from dockledger.sources.catalogs import fee_catalog



def _month(col: str):
    return F.trunc(F.col(col), "month")


def customer_monthly_fee_quantities(ledger: DataFrame) -> DataFrame:
    """Per customer, month, department and fee: lines, units and distinct work orders."""
    return ledger.groupBy("customer", _month("submitted_at").alias("month"), "department", "fee_type").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("total_quantity"),
        F.countDistinct("work_order_id").alias("n_orders"),
    )


def department_daily_volume(ledger: DataFrame) -> DataFrame:
    """Per calendar day and department: distinct work orders, lines and units."""
    return ledger.groupBy(F.to_date("submitted_at").alias("day"), "department").agg(
        F.countDistinct("work_order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("total_quantity"),
    )


def top_fees_by_department(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k fees with the most units per department (ties: more lines, then fee text)."""
    totals = ledger.groupBy("department", "fee_type").agg(
        F.sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("n_lines")
    )
    w = Window.partitionBy("department").orderBy(
        F.desc_nulls_last("total_quantity"), F.desc("n_lines"), F.asc_nulls_last("fee_type")
    )
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("department", "rank", "fee_type", "total_quantity", "n_lines")
    )


def order_size_distribution(ledger: DataFrame) -> DataFrame:
    """How many work orders (non-null wo_number) have each number of lines."""
    orders = (
        ledger.where(F.col("wo_number").isNotNull())
        .groupBy("wo_number")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("q"))
    )
    return orders.groupBy("n_lines").agg(F.count(F.lit(1)).alias("n_orders"), F.sum("q").alias("total_quantity"))


def carrier_mix_by_customer(ledger: DataFrame) -> DataFrame:
    """Per customer: orders, orders shipping SPD, orders shipping LTL and the LTL share."""
    orders = (
        ledger.where(F.col("wo_number").isNotNull())
        .groupBy("customer", "wo_number")
        .agg(
            F.max(F.col("carrier_type") == "SPD").alias("spd"),
            F.max(F.col("carrier_type") == "LTL").alias("ltl"),
        )
    )
    return (
        orders.groupBy("customer")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count(F.when(F.col("spd"), 1)).alias("n_spd"),
            F.count(F.when(F.col("ltl"), 1)).alias("n_ltl"),
        )
        .withColumn("ltl_share", F.col("n_ltl").cast("double") / F.col("n_orders"))
    )


def customer_activity(ledger: DataFrame) -> DataFrame:
    """Per customer: first and last order time, orders, lines, units and active days."""
    return ledger.groupBy("customer").agg(
        F.min("submitted_at").alias("first_order_at"),
        F.max("submitted_at").alias("last_order_at"),
        F.countDistinct("work_order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("total_quantity"),
        F.countDistinct(F.to_date("submitted_at")).alias("active_days"),
    )


def customer_department_matrix(ledger: DataFrame) -> DataFrame:
    """One row per customer with its units under each department tab and the rest."""
    d = F.col("department")
    known = d.isin("Receiving", "Shipping", "Crossdock")

    def qty_if(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("quantity"))), F.lit(0)).cast("bigint")

    return ledger.groupBy("customer").agg(
        qty_if(d == "Receiving").alias("receiving_qty"),
        qty_if(d == "Shipping").alias("shipping_qty"),
        qty_if(d == "Crossdock").alias("crossdock_qty"),
        qty_if(~F.coalesce(known, F.lit(False))).alias("other_qty"),
    )


def _pair_usage(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("department", "fee_type").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("total_quantity"), F.max("submitted_at").alias("last_used")
    )


def shared_fee_usage(ledger: DataFrame, fees: DataFrame) -> DataFrame:
    """For fees listed under two or more departments: ledger lines and units per department."""
    cat = fee_catalog(fees)
    shared = cat.groupBy("fee_type").agg(F.countDistinct("department").alias("_n")).where(F.col("_n") >= 2)
    pairs = cat.join(shared, "fee_type", "left_semi").select("fee_type", "department")
    z = F.lit(0).cast("bigint")
    return (
        small(pairs)
        .join(_pair_usage(ledger), ["department", "fee_type"], "left")
        .select(
            "fee_type",
            "department",
            F.coalesce("n_lines", z).alias("n_lines"),
            F.coalesce("total_quantity", z).alias("total_quantity"),
        )
    )


def fee_catalog_coverage(ledger: DataFrame, fees: DataFrame) -> DataFrame:
    """Every catalog pair with its ledger line count and last use (null when unused)."""
    pairs = fee_catalog(fees).select("department", "fee_type")
    return (
        small(pairs)
        .join(_pair_usage(ledger), ["department", "fee_type"], "left")
        .select("department", "fee_type", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"), "last_used")
    )


def work_order_lookup(ledger: DataFrame, wo_id: str) -> DataFrame:
    """Every ledger row of one work order id (exact text; the filter reaches the Parquet scan)."""
    return ledger.where(F.col("work_order_id") == F.lit(wo_id)).select(
        "work_order_id", "line_no", "department", "fee_type", "quantity", "customer", "reference_number", "submitted_at"
    )


def reference_lookup(ledger: DataFrame, ref: str) -> DataFrame:
    """Work orders filed under a reference, ignoring surrounding str.strip() whitespace."""
    target = ref.strip()
    rows = ledger
    if target:
        # Cheap pre-filter that Parquet can evaluate: the stripped text is inside the stored one.
        rows = rows.where(F.col("reference_number").contains(target))
    rows = rows.where(py_strip(F.col("reference_number")) == F.lit(target))
    return rows.groupBy("work_order_id", "reference_number").agg(
        F.min("customer").alias("customer"),
        F.min("submitted_at").alias("submitted_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("total_quantity"),
    ).select("work_order_id", "customer", "submitted_at", "reference_number", "n_lines", "total_quantity")


def reused_reference_numbers(ledger: DataFrame) -> DataFrame:
    """Reference texts carried by two or more work orders, with their customers and time span."""
    orders = ledger.where(F.col("wo_number").isNotNull())
    return (
        orders.groupBy("reference_number")
        .agg(
            F.countDistinct("wo_number").alias("n_orders"),
            F.array_sort(F.collect_set("customer")).alias("customers"),
            F.min("submitted_at").alias("first_at"),
            F.max("submitted_at").alias("last_at"),
        )
        .where(F.col("n_orders") >= 2)
    )
