"""Customer and fee catalogs.

Catalogs are input tables; no catalog value is built into the engine.  They are
small and fixed in size, so joins against them are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.config import small

# The form's three department tabs, in the order their fees are listed in an order.
DEPARTMENT_TABS = [("Receiving", 1), ("Shipping", 2), ("Crossdock", 3)]


def department_tabs(spark) -> DataFrame:
    """department, dept_rank of the three tabs."""
    return spark.createDataFrame(DEPARTMENT_TABS, "department string, dept_rank int")


def customer_catalog(customers: DataFrame) -> DataFrame:
    """The distinct allowed customer codes, unchanged."""
    return customers.select("customer").where(F.col("customer").isNotNull()).distinct()


def fee_catalog(fees: DataFrame) -> DataFrame:
    """The distinct allowed (department, fee_type) pairs with the department's rank."""
    return (
        fees.where(F.col("department").isNotNull() & F.col("fee_type").isNotNull())
        .groupBy("department", "fee_type")
        .agg(F.min("dept_rank").alias("dept_rank"))
        .select("department", "dept_rank", "fee_type")
    )


def departments(fees: DataFrame) -> DataFrame:
    """The departments with their rank (Receiving 1, Shipping 2, Crossdock 3)."""
    return fee_catalog(fees).groupBy("department").agg(F.min("dept_rank").alias("dept_rank"))


def master_fee_list(fees: DataFrame) -> DataFrame:
    """Every fee label once, with the sorted departments offering it."""
    return (
        fee_catalog(fees)
        .groupBy("fee_type")
        .agg(
            F.countDistinct("department").alias("n_departments"),
            F.array_sort(F.collect_set("department")).alias("departments"),
        )
    )


def known_customer_flag(df: DataFrame, customers: DataFrame, col: str = "customer", out: str = "customer_known") -> DataFrame:
    """Add ``out``: the exact text of ``col`` is a catalog code (null is unknown)."""
    cat = small(customer_catalog(customers).withColumnRenamed("customer", "_cat_customer").withColumn("_known", F.lit(True)))
    return (
        df.join(cat, df[col] == cat["_cat_customer"], "left")
        .withColumn(out, F.coalesce(F.col("_known"), F.lit(False)))
        .drop("_cat_customer", "_known")
    )


def fee_pair_flag(df: DataFrame, fees: DataFrame, dept: str = "department", fee: str = "fee_type",
                  out: str = "fee_ok", rank_out: str | None = None) -> DataFrame:
    """Add ``out``: (dept, fee) is exactly a catalog pair; optionally the catalog rank."""
    cat = fee_catalog(fees).select(
        F.col("department").alias("_cat_dept"), F.col("fee_type").alias("_cat_fee"), F.col("dept_rank").alias("_cat_rank")
    )
    cat = small(cat)
    joined = df.join(cat, (df[dept] == cat["_cat_dept"]) & (df[fee] == cat["_cat_fee"]), "left")
    joined = joined.withColumn(out, F.col("_cat_dept").isNotNull())
    if rank_out:
        joined = joined.withColumn(rank_out, F.col("_cat_rank"))
    return joined.drop("_cat_dept", "_cat_fee", "_cat_rank")
