"""Charges that intake rejected only for letter case or stray white space, with the values to correct."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.config import large, small
from dockledger.functions.text import PY_WHITESPACE_CLASS, is_blank, py_strip
from dockledger.operators.checks import CARRIERS, distinct_lines, distinct_submissions, quantity_ok
from dockledger.sources.catalogs import customer_catalog, fee_catalog


def loose(text: Column) -> Column:
    """``text`` without outer white space, with single inner spaces and A-Z as a-z."""
    spaced = F.regexp_replace(py_strip(text), f"{PY_WHITESPACE_CLASS}+", " ")
    return F.translate(spaced, string.ascii_uppercase, string.ascii_lowercase)


def correct(df: DataFrame, allowed: DataFrame) -> DataFrame:
    """Add ``right_<column>`` for each column of ``allowed`` and ``known``.

    Values that are allowed together stay.  Others become the only allowed ones they match loosely, and stay if there are none or several.
    ``known`` tells whether the result is allowed.
    """
    columns = allowed.columns
    exact = allowed.select(*[F.col(c).alias(f"exact_{c}") for c in columns], F.lit(True).alias("is_exact"))
    keys = allowed.groupBy(*[loose(F.col(c)).alias(f"loose_{c}") for c in columns]).agg(
        F.count("*").alias("n"), *[F.first(c).alias(f"only_{c}") for c in columns]).where("n = 1").drop("n")
    found = df.join(small(exact), [F.col(c) == F.col(f"exact_{c}") for c in columns], "left")
    wrong = F.col("is_exact").isNull()  # only these are worth the pattern matching
    found = found.join(small(keys), [F.when(wrong, loose(df[c])) == F.col(f"loose_{c}") for c in columns], "left")
    known = F.col("is_exact").isNotNull() | F.col(f"only_{columns[0]}").isNotNull()
    return found.select(*[df[c] for c in df.columns], *[F.coalesce(f"only_{c}", df[c]).alias(f"right_{c}") for c in columns], known.alias("known"))


def recoverable_fee_lines(submissions: DataFrame, fee_lines: DataFrame, customers: DataFrame, fees: DataFrame) -> DataFrame:
    """Lines that give a ledger row once their values, or those of their order, are corrected, but not before.

    ``corrected`` names the columns that change.  Whether a line counts depends on itself and its order's header only, so
    headers and lines are corrected apart and joined once.
    """
    carriers = submissions.sparkSession.createDataFrame([(c,) for c in CARRIERS], "carrier_type string")
    orders = distinct_submissions(submissions, "submission_id", "reference_number", "customer", "carrier_type").where(~is_blank(F.col("reference_number")))
    orders = correct(orders, customer_catalog(customers)).where("known").drop("known")
    orders = correct(orders, carriers).where("known").drop("known", "reference_number")
    lines = correct(distinct_lines(fee_lines).where(quantity_ok()), fee_catalog(fees).select("department", "fee_type")).where("known")
    names = ["customer", "carrier_type", "department", "fee_type"]
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"right_{c}")), c) for c in names]))
    return orders.join(large(lines), "submission_id").withColumn("corrected", changed).where(F.size("corrected") > 0).select(
        "submission_id", "add_seq", *[F.col(f"right_{c}").alias(c) for c in names], "quantity", "corrected")
