"""Reports on intake outcomes: verdicts per day and per customer value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.operators.checks import judged_lines
from dockledger.operators.intake import judge_submissions, judged_lines_present



def verdict_counts_by_day(submissions: DataFrame, fee_lines: DataFrame, customers: DataFrame, fees: DataFrame) -> DataFrame:
    """Per calendar day of submitted_at and status: submissions and their valid lines."""
    subs = judge_submissions(submissions, judged_lines(fee_lines, fees), customers)
    return subs.groupBy(F.to_date("submitted_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("n_submissions"), F.sum("n_valid").cast("bigint").alias("n_valid_lines")
    )


def rejections_by_customer(submissions: DataFrame, fee_lines: DataFrame, customers: DataFrame, fees: DataFrame) -> DataFrame:
    """Per exact customer value and failing status: submissions and their rejected lines."""
    judged = judged_lines(fee_lines, fees)
    subs = judge_submissions(submissions, judged, customers).where(F.col("status") != "ACCEPTED")
    rejected = (
        judged_lines_present(judged, submissions)
        .where(F.col("reason").isNotNull())
        .groupBy("submission_id")
        .agg(F.count(F.lit(1)).alias("_rej"))
    )
    return (
        subs.join(rejected, "submission_id", "left")
        .groupBy("customer", "status")
        .agg(F.count(F.lit(1)).alias("n_submissions"), F.coalesce(F.sum("_rej"), F.lit(0)).cast("bigint").alias("n_rejected_lines"))
    )
