"""Fee lines: tagging, the department union, ledger line order and rejections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.operators.checks import distinct_lines, judged_lines
from dockledger.operators.ordering import chunk_numbers, chunked_row_number
from dockledger.sources.catalogs import department_tabs


def _present(lines: DataFrame, submissions: DataFrame) -> DataFrame:
    """Lines whose submission exists (lines of never-submitted drafts are left out)."""
    return lines.join(submissions.select("submission_id"), "submission_id", "left_semi")


def union_department_fees(submissions: DataFrame, fee_lines: DataFrame) -> DataFrame:
    """Receiving, Shipping and Crossdock lines of present submissions with their rank.

    UNION ALL semantics: a fee entered twice (two add_seq) stays twice.  Other
    department texts (case or space variants, null) are left out.
    """
    lines = _present(distinct_lines(fee_lines), submissions)
    depts = F.broadcast(department_tabs(fee_lines.sparkSession))
    return lines.join(depts, "department").select(
        "submission_id", "department", "dept_rank", "add_seq", "fee_type", "quantity"
    )


def line_chunks(valid_lines: DataFrame, out: str = "line_no"):
    """(numbered, offsets, chunk_keys) for line numbers per order by department rank, then entry order.

    See :func:`chunk_numbers`: a normal order has one chunk per department, and
    an order with millions of lines is spread over many tasks.
    """
    return chunk_numbers(valid_lines, ["submission_id"], ["dept_rank"], "add_seq", out)


def number_lines(valid_lines: DataFrame, out: str = "line_no") -> DataFrame:
    """Add ``out``: 1, 2, ... per submission by department rank, then entry order."""
    return chunked_row_number(valid_lines, ["submission_id"], ["dept_rank"], "add_seq", out)


def line_numbering(submissions: DataFrame, fee_lines: DataFrame, fees: DataFrame) -> DataFrame:
    """submission_id, add_seq, department, dept_rank, line_no of valid lines of present submissions."""
    lines = _present(judged_lines(fee_lines, fees), submissions).where("valid")
    return number_lines(lines).select("submission_id", "add_seq", "department", "dept_rank", "line_no")


def rejected_fee_lines(submissions: DataFrame, fee_lines: DataFrame, fees: DataFrame) -> DataFrame:
    """Lines of present submissions that fail the catalog or quantity rule, with the reason."""
    lines = _present(judged_lines(fee_lines, fees), submissions).where(F.col("reason").isNotNull())
    return lines.select("submission_id", "department", "add_seq", "fee_type", "quantity", "reason")


def unsubmitted_fee_lines(fee_lines: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per submission_id absent from submissions: its distinct lines and their quantity sum."""
    ids = submissions.select("submission_id").distinct()
    lines = fee_lines.select("submission_id", "add_seq", "quantity").join(ids, "submission_id", "left_anti").distinct()
    return lines.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("total_quantity")
    )


def line_rejections_by_fee(submissions: DataFrame, fee_lines: DataFrame, fees: DataFrame) -> DataFrame:
    """Rejected lines per exact (department, fee_type, reason)."""
    rej = rejected_fee_lines(submissions, fee_lines, fees)
    return rej.groupBy("department", "fee_type", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("submission_id").alias("n_submissions")
    )
