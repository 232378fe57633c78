"""Per-row checks on submissions and fee lines.

Each check keeps the row and adds a boolean flag; rows are one per distinct
key.  Membership checks are broadcast joins against the small catalogs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.functions.text import is_blank
from dockledger.sources.catalogs import fee_pair_flag, known_customer_flag

CARRIERS = ["SPD", "LTL"]


def distinct_submissions(submissions: DataFrame, *columns: str) -> DataFrame:
    """``columns`` (default: all) of one row per submission (re-delivered copies are whole-row equal).

    Columns are chosen first, so that long notes are neither read nor shuffled where nobody asks for them.
    A plain ``distinct`` drops copies in a partial aggregate before the shuffle,
    so a large group of copies never travels to, or piles up in, one task.
    """
    return submissions.select(*columns or submissions.columns).distinct()


def distinct_lines(fee_lines: DataFrame) -> DataFrame:
    """One row per distinct fee line; copies are dropped map-side as for submissions."""
    return fee_lines.distinct()


def reference_required(submissions: DataFrame) -> DataFrame:
    """submission_id, reference_number, is_blank (null or only str.strip whitespace)."""
    s = distinct_submissions(submissions, "submission_id", "reference_number")
    return s.select("submission_id", "reference_number", is_blank(F.col("reference_number")).alias("is_blank"))


def carrier_ok(col="carrier_type"):
    return F.coalesce(F.col(col).isin(*CARRIERS), F.lit(False))


def quantity_ok(col="quantity"):
    return F.coalesce(F.col(col) >= 1, F.lit(False))


def quantity_check(fee_lines: DataFrame) -> DataFrame:
    """submission_id, add_seq, quantity, quantity_ok (a whole number of at least 1)."""
    lines = fee_lines.select("submission_id", "add_seq", "quantity").distinct()
    return lines.select("submission_id", "add_seq", "quantity", quantity_ok().alias("quantity_ok"))


def carrier_check(submissions: DataFrame) -> DataFrame:
    """submission_id, carrier_type, carrier_ok (exactly SPD or LTL)."""
    s = distinct_submissions(submissions, "submission_id", "carrier_type")
    return s.select("submission_id", "carrier_type", carrier_ok().alias("carrier_ok"))


def customer_check(submissions: DataFrame, customers: DataFrame) -> DataFrame:
    """submission_id, customer, customer_known (exactly a catalog code)."""
    s = distinct_submissions(submissions, "submission_id", "customer")
    return known_customer_flag(s, customers)


def department_fee_check(fee_lines: DataFrame, fees: DataFrame) -> DataFrame:
    """submission_id, add_seq, department, fee_type, fee_ok (the pair is in the catalog)."""
    lines = fee_lines.select("submission_id", "add_seq", "department", "fee_type").distinct()
    return fee_pair_flag(lines, fees)


def judged_lines(fee_lines: DataFrame, fees: DataFrame) -> DataFrame:
    """Distinct lines with fee_ok, quantity_ok, valid, dept_rank and the rejection reason."""
    lines = fee_pair_flag(distinct_lines(fee_lines), fees, rank_out="dept_rank")
    return (
        lines.withColumn("quantity_ok", quantity_ok())
        .withColumn("valid", F.col("fee_ok") & F.col("quantity_ok"))
        .withColumn(
            "reason",
            F.when(~F.col("fee_ok"), F.lit("INVALID_FEE")).when(~F.col("quantity_ok"), F.lit("INVALID_QUANTITY")),
        )
    )


def line_counts(judged: DataFrame) -> DataFrame:
    """Per submission_id: n_lines and n_valid."""
    return judged.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("valid"), 1)).alias("n_valid")
    )


def has_fees(submissions: DataFrame, fee_lines: DataFrame, fees: DataFrame) -> DataFrame:
    """submission_id, n_lines, n_valid, has_fees for every submission (zeros without lines)."""
    s = distinct_submissions(submissions, "submission_id")
    counts = line_counts(judged_lines(fee_lines, fees))
    return (
        s.join(counts, "submission_id", "left")
        .select(
            "submission_id",
            F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
            F.coalesce("n_valid", F.lit(0)).alias("n_valid"),
        )
        .withColumn("has_fees", F.col("n_valid") > 0)
    )
