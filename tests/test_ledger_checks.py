"""Ledger checks and reports against values worked out by hand, on made-up rows."""

from __future__ import annotations

import datetime as dt

from dockledger.operators.quality import INTEGRITY_RULES, late_submissions, ledger_integrity_check, work_order_id_gaps
from dockledger.plans.migration import round_trip, rows_kept
from dockledger.schemas import CUSTOMER_CATALOG, FEE_CATALOG, LEDGER, SUBMISSIONS
from dockledger.sources import workbooks as wb

T0 = dt.datetime(2024, 3, 1, 10)


def _row(number, line=1, **changes):
    row = dict(submitted_at=T0, work_order_id=f"WO-{number or 0:06d}", reference_number="PO-1", department="Receiving", customer="CUS100", carrier_type="SPD",
               fee_type="Pallet Out", quantity=1, notes="", file_link="", wo_number=number, line_no=line, submission_id=number, batch_id=1)
    return tuple((row | changes)[f.name] for f in LEDGER.fields)


def _violations(spark, rows):
    customers = spark.createDataFrame([("CUS100",)], CUSTOMER_CATALOG)
    fees = spark.createDataFrame([("Receiving", 1, "Pallet Out")], FEE_CATALOG)
    return {r.rule: r.n_violations for r in ledger_integrity_check(spark.createDataFrame(rows, LEDGER), customers, fees).collect()}


def test_each_integrity_rule_finds_the_row_that_breaks_it(spark):
    good = [_row(1, 1), _row(1, 2), _row(2)]
    assert _violations(spark, good) == dict.fromkeys(INTEGRITY_RULES, 0)
    broken = [
        _row(None, None, work_order_id="WO-abc"),
        _row(3, work_order_id="WO-3"), _row(4, work_order_id="WO-000005"),
        _row(5, 1), _row(5, 1), _row(5, 1),  # two repeats, and no lines 2 and 3
        _row(6, 1), _row(6, 3),
        _row(7, 1), _row(7, 2, notes="other"),
        _row(8, quantity=0), _row(9, quantity=-4), _row(10, quantity=0),
        _row(11, fee_type="Pallet In"),
        _row(12, customer="cus100"),
    ]
    assert _violations(spark, good + broken) == {
        "MISSING_NUMBER": 1, "ID_TEXT_MISMATCH": 2, "DUPLICATE_LINE": 2, "LINE_GAP": 2, "HEADER_MISMATCH": 1,
        "BAD_QUANTITY": 3, "UNKNOWN_FEE": 1, "UNKNOWN_CUSTOMER": 1}


def test_gaps_lie_between_the_lowest_and_highest_number(spark):
    ledger = spark.createDataFrame([_row(n) for n in (10, 3, 4, 7, 7, None)], LEDGER)
    assert sorted(map(tuple, work_order_id_gaps(ledger).collect())) == [(5, 6, 2), (8, 9, 2)]


def test_late_submissions_look_back_at_smaller_ids(spark):
    times = {1: T0, 2: T0 - dt.timedelta(seconds=30), 3: T0 + dt.timedelta(microseconds=5), 4: T0 - dt.timedelta(hours=1), 5: T0 + dt.timedelta(days=1)}
    rows = [(i, t, "CUS100", "PO-1", "SPD", "", None) for i, t in times.items()]
    got = late_submissions(spark.createDataFrame(rows + rows[3:4], SUBMISSIONS)).collect()
    assert sorted(map(tuple, got)) == [(2, times[2], T0, 30), (4, times[4], T0, 3600)]


def test_round_trip_counts_changed_rows(spark):
    rows = [_row(1), _row(1), _row(2), _row(3, customer="CUS200")]
    ledger = spark.createDataFrame(rows, LEDGER)
    assert sorted(map(tuple, round_trip(ledger).collect())) == [("CUS100", 3, 3, 3), ("CUS200", 1, 1, 1)]
    changed = spark.createDataFrame([_row(1), _row(2, quantity=9), _row(2), _row(3, customer="CUS200")], LEDGER)
    assert sorted(map(tuple, rows_kept(ledger, wb.export_workbooks(changed)).collect())) == [("CUS100", 3, 3, 2), ("CUS200", 1, 1, 1)]


def test_round_trip_broadcasts_no_rows(spark, scratch):
    ledger = spark.createDataFrame([_row(1), _row(2)], LEDGER)
    ledger.write.parquet(f"{scratch}/ledger")
    wb.export_workbooks(ledger).write.parquet(f"{scratch}/books")
    kept = rows_kept(spark.read.parquet(f"{scratch}/ledger"), spark.read.parquet(f"{scratch}/books"))
    joins = [line for line in kept._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line]
    assert len(joins) == 1 and "source_file" in joins[0]  # read rows with the owners of their workbooks
