"""Intake on hand-built tables: verdict order, ids after the ledger, line order and links."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dockledger.operators.intake import submit_work_orders
from dockledger.schemas import FEE_LINES, LEDGER, SUBMISSIONS

# A made-up catalog in the shape of the form's lists.
FEES = [
    ("Receiving", 1, "Sort By Size"),
    ("Receiving", 1, "Wrap Pallet"),
    ("Shipping", 2, "Wrap Pallet"),
    ("Crossdock", 3, "Wrap Pallet"),
    ("Crossdock", 3, "Count Items"),
]
CUSTOMERS = [("CUS100",), ("CUS200",)]


def _catalogs(spark):
    return (
        spark.createDataFrame(CUSTOMERS, "customer string"),
        spark.createDataFrame(FEES, "department string, dept_rank int, fee_type string"),
    )


def _ledger(spark, numbers):
    rows = []
    for n in numbers:
        rows.append(
            (dt.datetime(2023, 1, 1), "WO-%06d" % n, "R", "Receiving", "CUS100", "SPD", "Wrap Pallet", 1, "", "", n, 1,
             None, 1)
        )
    return spark.createDataFrame(rows, LEDGER)


def test_one_order_end_to_end(spark):
    customers, fees = _catalogs(spark)
    ts = dt.datetime(2024, 3, 5, 14, 7, 9, 250000)
    subs = spark.createDataFrame([(7, ts, "CUS100", "PO-77", "LTL", "fragile", "bol.pdf")], SUBMISSIONS)
    lines = spark.createDataFrame(
        [
            (7, "Crossdock", 1, "Wrap Pallet", 2),
            (7, "Receiving", 2, "Sort By Size", 5),
            (7, "Shipping", 3, "Wrap Pallet", 1),
            (7, "Receiving", 4, "Sort By Size", 5),
        ],
        FEE_LINES,
    )
    r = submit_work_orders(subs, lines, customers, fees, ledger=_ledger(spark, [40, 41]))
    got = [
        (x.work_order_id, x.line_no, x.department, x.fee_type, x.quantity, x.file_link, x.submitted_at, x.notes)
        for x in r.rows.orderBy("line_no").collect()
    ]
    link = "uploads/20240305_140709_bol.pdf"
    sec = dt.datetime(2024, 3, 5, 14, 7, 9)
    assert got == [
        ("WO-000042", 1, "Receiving", "Sort By Size", 5, link, sec, "fragile"),
        ("WO-000042", 2, "Receiving", "Sort By Size", 5, link, sec, "fragile"),
        ("WO-000042", 3, "Shipping", "Wrap Pallet", 1, link, sec, "fragile"),
        ("WO-000042", 4, "Crossdock", "Wrap Pallet", 2, link, sec, "fragile"),
    ]
    v = r.verdicts.first()
    assert (v.status, v.message, v.work_order_id) == ("ACCEPTED", "Work Order WO-000042 submitted successfully!", "WO-000042")


def test_verdict_order_and_rejected_lines(spark):
    customers, fees = _catalogs(spark)
    t = dt.datetime(2024, 1, 1, 8, 0, 0)
    # Made-up submissions, one per rule; ids give the expected status.
    subs = spark.createDataFrame(
        [
            (1, t, "CUS100", "", "SPD", None, None),  # blank and no fees: blank wins
            (2, t, "CUS100", "\t ", "SPD", None, None),
            (3, t, "CUS100", "\u200b", "SPD", None, None),  # not whitespace to str.strip
            (4, t, "CUS100", "PO-1", "SPD", None, None),  # no valid line
            (5, t, "cus100", "PO-1", "SPD", None, None),
            (6, t, "CUS100", "PO-1", "spd", None, None),
            (7, t, "CUS200", " PO-1 ", "LTL", None, ""),
            (7, t, "CUS200", " PO-1 ", "LTL", None, ""),  # re-delivered copy
        ],
        SUBMISSIONS,
    )
    def good(sid, seq):
        return (sid, "Receiving", seq, "Sort By Size", 1)

    lines = spark.createDataFrame(
        [good(2, 1), good(2, 2), good(3, 1), good(5, 1), good(6, 1), good(7, 1), good(7, 1),
         (4, "Shipping", 1, "Sort By Size", 3), (4, "Receiving", 2, "Wrap Pallet", 0), (7, "Crossdock", 2, "Wrap Pallet", 2),
         (9, "Receiving", 1, "Sort By Size", 1)],
        FEE_LINES,
    )
    r = submit_work_orders(subs, lines, customers, fees, base=0)
    status = {x.submission_id: x.status for x in r.verdicts.collect()}
    assert status == {1: "REFERENCE_REQUIRED", 2: "REFERENCE_REQUIRED", 3: "ACCEPTED", 4: "NO_FEES",
                      5: "UNKNOWN_CUSTOMER", 6: "INVALID_CARRIER", 7: "ACCEPTED"}
    rej = {(x.submission_id, x.add_seq): x.reason for x in r.rejected_lines.collect()}
    assert rej == {(4, 1): "INVALID_FEE", (4, 2): "INVALID_QUANTITY"}
    rows = r.rows.orderBy("wo_number", "line_no").collect()
    assert [(x.submission_id, x.work_order_id, x.line_no) for x in rows] == [
        (3, "WO-000001", 1), (7, "WO-000002", 1), (7, "WO-000002", 2)
    ]
    assert rows[1].reference_number == " PO-1 " and rows[1].file_link == "" and rows[1].notes == ""


def test_ids_follow_time_then_id_and_do_not_depend_on_partitions(spark, small_dir):
    from dockledger.sources.tables import IntakeTables

    t = IntakeTables.load(spark, small_dir)
    a = submit_work_orders(t.submissions, t.fee_lines, t.customers, t.fees, ledger=t.ledger).ids
    b = submit_work_orders(t.submissions.repartition(3), t.fee_lines.repartition(5), t.customers, t.fees,
                           ledger=t.ledger).ids
    cols = ["submission_id", "wo_number"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    rows = a.orderBy("wo_number").collect()
    base = t.ledger.agg(F.max("wo_number")).first()[0]
    assert [r.wo_number for r in rows] == list(range(base + 1, base + 1 + len(rows)))
    keys = [(r.submitted_at, r.submission_id) for r in rows]
    assert keys == sorted(keys)
