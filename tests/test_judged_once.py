"""Intake reads and judges the fee lines once, however many outputs need them."""

import datetime as dt

from dockledger.operators.intake import submit_work_orders
from dockledger.schemas import FEE_LINES, SUBMISSIONS


def test_ledger_rows_come_from_the_judged_lines(spark, scratch):
    customers = spark.createDataFrame([("CUS1",)], "customer string")
    fees = spark.createDataFrame([("Shipping", 2, "Label")], "department string, dept_rank int, fee_type string")
    submissions = spark.createDataFrame([(1, dt.datetime(2024, 1, 2), "CUS1", "R", "SPD", None, None)], SUBMISSIONS)
    spark.createDataFrame([(1, "Shipping", 7, "Label", 3), (1, "Shipping", 2, "Label", 4)], FEE_LINES).write.parquet(f"{scratch}/given-lines")
    rows = submit_work_orders(submissions, spark.read.parquet(f"{scratch}/given-lines"), customers, fees, base=0).rows
    assert not [f for f in rows.inputFiles() if "given-lines" in f]
    assert sorted((r.line_no, r.quantity) for r in rows.collect()) == [(1, 4), (2, 3)]
