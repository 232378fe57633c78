"""Data-quality jobs: repeats, late rows, ledger invariants, id gaps and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.config import small
from dockledger.functions.ids import format_work_order_id, parse_work_order_id
from dockledger.functions.stamps import epoch_seconds, truncate_to_seconds
from dockledger.operators.checks import distinct_submissions
from dockledger.operators.ordering import next_value, ordered_positions, prior_max
from dockledger.sources.catalogs import customer_catalog, fee_catalog



def duplicate_submissions(submissions: DataFrame) -> DataFrame:
    """submission_ids delivered in two or more rows, and whether all copies agree."""
    cols = [c for c in submissions.columns]
    per_row = submissions.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_row.groupBy("submission_id")
        .agg(F.sum("_c").alias("n_copies"), F.count(F.lit(1)).alias("_variants"))
        .where(F.col("n_copies") >= 2)
        .select("submission_id", F.col("n_copies").cast("bigint"), (F.col("_variants") == 1).alias("identical"))
    )


def late_submissions(submissions: DataFrame) -> DataFrame:
    """Submissions stamped earlier than one with a smaller id, and by how many seconds."""
    s = distinct_submissions(submissions, "submission_id", "submitted_at").select(
        "submission_id", truncate_to_seconds(F.col("submitted_at")).alias("submitted_at")
    )
    s = ordered_positions(s, ["submission_id"], pos_col="_pos")
    s = prior_max(s, "_pos", "submitted_at", "prior_max")
    return s.where(F.col("submitted_at") < F.col("prior_max")).select(
        "submission_id",
        "submitted_at",
        "prior_max",
        (epoch_seconds(F.col("prior_max")) - epoch_seconds(F.col("submitted_at"))).cast("bigint").alias(
            "lateness_seconds"
        ),
    )


def work_order_id_gaps(ledger: DataFrame) -> DataFrame:
    """Maximal runs of numbers missing between the ledger's lowest and highest wo_number."""
    nums = ledger.where(F.col("wo_number").isNotNull()).select("wo_number").distinct()
    nums = ordered_positions(nums, ["wo_number"], pos_col="_pos")
    nums = next_value(nums, "_pos", "wo_number", "_next")
    return nums.where(F.col("_next") > F.col("wo_number") + 1).select(
        (F.col("wo_number") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("wo_number") - 1).alias("n_missing"),
    )


def ledger_id_quarantine(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose work_order_id yields no number; kept apart so numbering can go on."""
    return ledger.where(parse_work_order_id(F.col("work_order_id")).isNull()).select(
        "work_order_id",
        "submitted_at",
        "customer",
        "reference_number",
        "department",
        "fee_type",
        "quantity",
        "batch_id",
        F.lit("UNPARSEABLE_ID").alias("reason"),
    )


INTEGRITY_RULES = [
    "MISSING_NUMBER",
    "ID_TEXT_MISMATCH",
    "DUPLICATE_LINE",
    "LINE_GAP",
    "HEADER_MISMATCH",
    "BAD_QUANTITY",
    "UNKNOWN_FEE",
    "UNKNOWN_CUSTOMER",
]


def ledger_integrity_check(ledger: DataFrame, customers: DataFrame, fees: DataFrame) -> DataFrame:
    """Violations of each ledger invariant, always one row per rule.

    One scan feeds three aggregation levels: (wo_number, line_no), wo_number,
    and the whole ledger; row-level counts ride along as sums.
    """
    cust = small(customer_catalog(customers).select(F.col("customer").alias("_cc"), F.lit(True).alias("_cust_ok")))
    pairs = small(
        fee_catalog(fees).select(F.col("department").alias("_cd"), F.col("fee_type").alias("_cf"), F.lit(True).alias("_fee_ok"))
    )
    rows = ledger.join(cust, ledger["customer"] == cust["_cc"], "left").join(
        pairs, (ledger["department"] == pairs["_cd"]) & (ledger["fee_type"] == pairs["_cf"]), "left"
    )
    header = F.struct("submitted_at", "reference_number", "customer", "carrier_type", "notes", "file_link")
    flags = rows.select(
        "wo_number",
        "line_no",
        header.alias("_h"),
        F.when(F.col("wo_number").isNull(), 1).otherwise(0).alias("missing"),
        F.when(
            F.col("wo_number").isNotNull()
            & ~F.coalesce(F.col("work_order_id") == format_work_order_id(F.col("wo_number")), F.lit(False)),
            1,
        ).otherwise(0).alias("mismatch"),
        F.when(F.coalesce(F.col("quantity") < 1, F.lit(False)), 1).otherwise(0).alias("bad_qty"),
        F.when(F.col("_fee_ok").isNull(), 1).otherwise(0).alias("unknown_fee"),
        F.when(F.col("_cust_ok").isNull(), 1).otherwise(0).alias("unknown_customer"),
    )
    lvl1 = flags.groupBy("wo_number", "line_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_h").alias("h_min"),
        F.max("_h").alias("h_max"),
        *[F.sum(c).alias(c) for c in ["missing", "mismatch", "bad_qty", "unknown_fee", "unknown_customer"]],
    )
    lvl2 = lvl1.groupBy("wo_number").agg(
        F.sum(F.when(F.col("wo_number").isNotNull() & F.col("line_no").isNotNull(), F.col("n") - 1).otherwise(0)).alias(
            "dup"
        ),
        F.sum(F.when(F.col("line_no").isNotNull(), F.col("n")).otherwise(0)).alias("k"),
        F.count("line_no").alias("distinct_lines"),
        F.min("line_no").alias("lo"),
        F.max("line_no").alias("hi"),
        F.min("h_min").alias("h_min"),
        F.max("h_max").alias("h_max"),
        *[F.sum(c).alias(c) for c in ["missing", "mismatch", "bad_qty", "unknown_fee", "unknown_customer"]],
    )
    is_order = F.col("wo_number").isNotNull()
    gap = is_order & (F.col("k") > 0) & ~((F.col("distinct_lines") == F.col("k")) & (F.col("lo") == 1) & (F.col("hi") == F.col("k")))
    hdr_diff = is_order & ~F.col("h_min").eqNullSafe(F.col("h_max"))
    totals = lvl2.agg(
        F.sum("missing").alias("MISSING_NUMBER"),
        F.sum("mismatch").alias("ID_TEXT_MISMATCH"),
        F.sum("dup").alias("DUPLICATE_LINE"),
        F.count(F.when(gap, 1)).alias("LINE_GAP"),
        F.count(F.when(hdr_diff, 1)).alias("HEADER_MISMATCH"),
        F.sum("bad_qty").alias("BAD_QUANTITY"),
        F.sum("unknown_fee").alias("UNKNOWN_FEE"),
        F.sum("unknown_customer").alias("UNKNOWN_CUSTOMER"),
    )
    stack = "stack({n}, {pairs}) as (rule, n_violations)".format(
        n=len(INTEGRITY_RULES), pairs=", ".join(f"'{r}', cast(coalesce({r}, 0) as bigint)" for r in INTEGRITY_RULES)
    )
    return totals.selectExpr(stack)


def next_work_order_id(ledger: DataFrame) -> DataFrame:
    """The id the next saved order gets: largest wo_number plus one, and the quarantined row count."""
    agg = ledger.agg(F.max("wo_number").alias("_m"), F.count(F.when(F.col("wo_number").isNull(), 1)).alias("n_quarantined"))
    nxt = (F.coalesce(F.col("_m"), F.lit(0)) + 1).cast("bigint")
    return agg.select(nxt.alias("next_number"), format_work_order_id(nxt).alias("next_id"), "n_quarantined")


def parse_work_order_ids(ledger: DataFrame) -> DataFrame:
    """Each distinct work_order_id with the number read from it."""
    ids = ledger.select("work_order_id").distinct()
    return ids.select("work_order_id", parse_work_order_id(F.col("work_order_id")).alias("number"))


def format_work_order_ids(ledger: DataFrame) -> DataFrame:
    """Each distinct non-null wo_number rendered as an id."""
    nums = ledger.where(F.col("wo_number").isNotNull()).select("wo_number").distinct()
    return nums.select("wo_number", format_work_order_id(F.col("wo_number")).alias("work_order_id"))


def unknown_customer_report(submissions: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer values that are not catalog codes, with counts and first and last time seen."""
    s = distinct_submissions(submissions, "submission_id", "customer", "submitted_at")
    cat = small(customer_catalog(customers))
    unknown = s.join(cat, "customer", "left_anti")
    return unknown.groupBy("customer").agg(
        F.count(F.lit(1)).alias("n_submissions"), F.min("submitted_at").alias("first_seen"), F.max("submitted_at").alias("last_seen")
    )
