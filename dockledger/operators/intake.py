"""Batch intake: validate submissions, number accepted orders, flatten to ledger rows.

The form checks the reference, then that the order has fees; its widgets make
every other bad value impossible, but tables can hold them, so the customer and
carrier are checked next.  Accepted orders get consecutive numbers after the
stored ledger's largest, in (submitted_at truncated to seconds, submission_id)
order; a rejected submission uses no number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.config import saved
from dockledger.functions.ids import format_work_order_id
from dockledger.functions.stamps import attachment_path, truncate_to_seconds
from dockledger.functions.text import is_blank
from dockledger.operators.checks import carrier_ok, distinct_submissions, judged_lines, line_counts
from dockledger.operators.lines import line_chunks
from dockledger.operators.ordering import apply_chunk_offsets, ordered_positions
from dockledger.schemas import LEDGER_ROW
from dockledger.sources.catalogs import known_customer_flag

MESSAGES = {
    "REFERENCE_REQUIRED": "Reference Number is required.",
    "NO_FEES": "At least one fee must be added to the work order.",
    "UNKNOWN_CUSTOMER": "Customer is not in the customer catalog.",
    "INVALID_CARRIER": "Carrier type must be SPD or LTL.",
}


def status_expr(ref_blank, n_valid, customer_known, carrier_is_ok):
    """First failing rule wins."""
    return (
        F.when(ref_blank, F.lit("REFERENCE_REQUIRED"))
        .when(F.coalesce(n_valid, F.lit(0)) == 0, F.lit("NO_FEES"))
        .when(~customer_known, F.lit("UNKNOWN_CUSTOMER"))
        .when(~carrier_is_ok, F.lit("INVALID_CARRIER"))
        .otherwise(F.lit("ACCEPTED"))
    )


def message_expr(status, work_order_id):
    m = F.when(status == "ACCEPTED", F.concat(F.lit("Work Order "), work_order_id, F.lit(" submitted successfully!")))
    for k, v in MESSAGES.items():
        m = m.when(status == k, F.lit(v))
    return m


def max_work_order_number(ledger: DataFrame | None) -> int:
    """Largest non-null wo_number of the ledger, 0 for none; read once, before any write."""
    if ledger is None:
        return 0
    v = ledger.agg(F.max("wo_number")).first()[0]
    return int(v) if v is not None else 0


def judge_submissions(submissions: DataFrame, judged: DataFrame, customers: DataFrame, *also: str) -> DataFrame:
    """Distinct submissions (what the rules and the numbering read of them, and ``also``) with n_lines, n_valid and status."""
    s = distinct_submissions(submissions, "submission_id", "submitted_at", "reference_number", "customer", "carrier_type", *also)
    s = s.join(line_counts(judged), "submission_id", "left")
    s = known_customer_flag(s, customers)
    return s.withColumn(
        "status",
        status_expr(is_blank(F.col("reference_number")), F.col("n_valid"), F.col("customer_known"), carrier_ok()),
    ).withColumn("n_valid", F.coalesce("n_valid", F.lit(0))).withColumn("n_lines", F.coalesce("n_lines", F.lit(0)))


def number_orders(accepted: DataFrame, base: int, ts_col: str = "submitted_at", id_col: str = "submission_id") -> DataFrame:
    """Add wo_number = base + 1, 2, ... in (ts_col, id_col) order, and work_order_id.

    ``ts_col`` must already be truncated to seconds.
    """
    numbered = ordered_positions(accepted, [ts_col, id_col], pos_col="_rank")
    return (
        numbered.withColumn("wo_number", F.col("_rank") + F.lit(base))
        .withColumn("work_order_id", format_work_order_id(F.col("wo_number")))
        .drop("_rank")
    )


@dataclass
class IntakeResult:
    """The three outputs of one intake batch, and the ids of its accepted orders."""

    rows: DataFrame
    verdicts: DataFrame
    rejected_lines: DataFrame
    ids: DataFrame  # submission_id, submitted_at, wo_number, work_order_id
    submissions: DataFrame
    cached: tuple = ()

    def accepted(self, *columns: str) -> DataFrame:
        """The accepted orders' ids with these ``columns`` of their submissions."""
        return self.ids.join(distinct_submissions(self.submissions, "submission_id", *columns), "submission_id")

    def release(self) -> None:
        """Drop the judged inputs kept for writing several outputs."""
        for df in self.cached:
            df.unpersist()


def submit_work_orders(submissions: DataFrame, fee_lines: DataFrame, customers: DataFrame, fees: DataFrame,
                       ledger: DataFrame | None = None, base: int | None = None,
                       keep_judged: bool = False) -> IntakeResult:
    """Validate and number one batch; ledger rows, verdicts and rejected lines.

    ``base`` is the id base (largest stored wo_number); it is read from
    ``ledger`` when not given.  Lines of absent submissions are ignored.  Submissions are judged once and their
    statuses stored.  So are the lines, or with ``keep_judged`` they are persisted until ``release()`` is called.
    """
    if base is None:
        base = max_work_order_number(ledger)
    judged = judged_lines(fee_lines, fees)
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK) if keep_judged else saved(judged, "judged-lines")
    subs = judge_submissions(submissions, judged, customers)
    subs = saved(subs.select("submission_id", truncate_to_seconds(F.col("submitted_at")).alias("submitted_at"), "status"), "judged")

    ids = number_orders(subs.where(F.col("status") == "ACCEPTED").select("submission_id", "submitted_at"), base)
    verdicts = (
        subs.select("submission_id", "status")
        .join(ids.select("submission_id", "work_order_id"), "submission_id", "left")
        .select("submission_id", "status", message_expr(F.col("status"), F.col("work_order_id")).alias("message"),
                "work_order_id")
    )

    rejected = judged_lines_present(judged, submissions).where(F.col("reason").isNotNull()).select(
        "submission_id", "department", "add_seq", "fee_type", "quantity", "reason"
    )
    result = IntakeResult(None, verdicts, rejected, ids, submissions, (judged,) if keep_judged else ())

    valid = judged.where("valid").select("submission_id", "department", "dept_rank", "add_seq", "fee_type", "quantity")
    # Header fields ride on the per-chunk offsets, so the lines, already
    # clustered by chunk for numbering, are not shuffled again by order.
    numbered, offsets, chunk_keys = line_chunks(valid)
    headers = result.accepted("reference_number", "customer", "carrier_type", "notes", "file_name")
    rows = (
        apply_chunk_offsets(numbered, offsets.join(headers, "submission_id"), chunk_keys, "line_no")
        .select(
            "submitted_at",
            "work_order_id",
            "reference_number",
            "department",
            "customer",
            "carrier_type",
            "fee_type",
            "quantity",
            F.coalesce("notes", F.lit("")).alias("notes"),
            attachment_path(F.col("submitted_at"), F.col("file_name")).alias("file_link"),
            "wo_number",
            "line_no",
            "submission_id",
        )
    )
    result.rows = rows.select([F.col(f.name).cast(f.dataType) for f in LEDGER_ROW.fields])
    return result


def judged_lines_present(judged: DataFrame, submissions: DataFrame) -> DataFrame:
    """Judged lines of submissions that exist."""
    return judged.join(submissions.select("submission_id"), "submission_id", "left_semi")
