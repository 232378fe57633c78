import datetime as dt

from dockledger.operators import billing
from dockledger.schemas import LEDGER

# Ledger lines made up for these tests.
COLUMNS = ("submitted_at timestamp_ntz, work_order_id string, reference_number string, department string, customer string, "
           "fee_type string, quantity long, submission_id long, line_no int")


def lines(spark, *rows):
    return spark.createDataFrame([(dt.datetime(2024, month, 5), order, reference, "Shipping", "ACME", "Wrap", n, i, 1)
                                  for i, (month, order, reference, n) in enumerate(rows)], COLUMNS)


def test_a_fee_on_two_orders_counts_as_double_but_not_twice_on_one(spark):
    ledger = lines(spark, (2, "WO-2", " po-1", 5), (1, "WO-3", "po-1 ", 7), (1, "WO-3", "po-1", 1), (1, "WO-4", "po-2", 2), (1, "WO-4", "po-2", 2), (1, "WO-5", " ", 1), (1, "WO-6", " ", 1))
    (found,) = billing.double_billed_fees(ledger).collect()
    assert (found.reference_number, found.work_order_ids, found.total_quantity, found.repeat_quantity) == ("po-1", ["WO-2", "WO-3"], 13, 5)


def test_only_invoiced_months_are_adjusted(spark):
    ledger, new = lines(spark, (2, "WO-1", "a", 10)), lines(spark, (1, "WO-2", "b", 1), (2, "WO-3", "c", 2), (3, "WO-4", "d", 4))
    found = {r.month.month: (r.added_quantity, r.invoiced_quantity, r.corrected_quantity) for r in billing.late_billing_adjustments(ledger, new).collect()}
    assert found == {1: (1, 0, 1), 2: (2, 10, 12)}
    assert billing.late_billing_adjustments(ledger.limit(0), new).count() == 0


def test_quantities_are_compared_with_the_lower_median(spark):
    rows = lines(spark, (1, "WO-1", "a", 2), (1, "WO-2", "b", 3), (1, "WO-3", "c", 19), (1, "WO-4", "d", 30), (1, "WO-5", "e", 2**62), (1, "WO-6", "f", 1))
    assert {r.quantity for r in billing.unusual_quantities(rows, rows, factor=10).collect()} == {30, 2**62}


def test_the_fee_that_most_often_goes_along_is_named(spark):
    # Made-up orders, each a set of fees.
    orders = ["ab", "ab", "ab", "ac", "abd", "d", "a", "c", "e"]
    rows = [(f"WO-{i}", i, "ACME", "Shipping", fee, i, i) for i, fees in enumerate(orders) for fee in fees * 2]
    ledger = spark.createDataFrame(rows, "work_order_id string, submission_id long, customer string, department string, fee_type string, wo_number long, quantity long")
    found = {r.submission_id: (r.missing_fee, r.present_fee, round(r.share, 3)) for r in billing.likely_missing_fees(ledger, ledger.where("submission_id >= 3")).collect()}
    assert found == {3: ("b", "a", 0.667), 4: ("c", "a", 0.167), 5: ("a", "d", 0.5), 6: ("b", "a", 0.667), 7: ("a", "c", 0.5)}


def test_a_missing_fee_is_found_behind_all_fees_of_an_order(spark):
    # Made-up orders: "a" goes along with b, c and d before e, and the last order has all of these but e.
    orders = ["abcde", "abcd", "abc", "ab", "abcd"]
    rows = [(f"WO-{i}", i, "ACME", "Shipping", fee, i, i) for i, fees in enumerate(orders) for fee in fees]
    ledger = spark.createDataFrame(rows, "work_order_id string, submission_id long, customer string, department string, fee_type string, wo_number long, quantity long")
    found = billing.likely_missing_fees(ledger, ledger.where("submission_id IN (0, 4)"))
    assert [(r.submission_id, r.missing_fee, r.present_fee, round(r.share, 3)) for r in found.collect()] == [(4, "e", "d", 0.333)]
    assert "slice(company" in found._jdf.queryExecution().analyzed().toString()  # the rest of a long list is not searched


def test_repairing_order_ids_keeps_the_earliest_and_settles(spark):
    # Made-up ledger lines: number 2 is used by two orders, and one order has no number.
    at = [dt.datetime(2024, 1, day) for day in (1, 2, 3, 4)]
    rows = [(at[0], "WO-000001", "a", 1), (at[2], "WO-000002", "late", 2), (at[1], "WO-000002", "early", 2), (at[1], "WO-000002", "early", 2), (at[3], "X-5", "none", None)]
    ledger = spark.createDataFrame([(t, i, r, "Shipping", "ACME", "SPD", "Wrap", 1, "", "", n, 1, None, 1) for t, i, r, n in rows], LEDGER)
    repaired = billing.repair_order_ids(ledger)
    assert sorted((r.reference_number, r.old_id, r.work_order_id, r.wo_number, r.renumbered) for r in repaired.collect()) == [
        ("a", "WO-000001", "WO-000001", 1, False), *[("early", "WO-000002", "WO-000002", 2, False)] * 2,
        ("late", "WO-000002", "WO-000003", 3, True), ("none", "X-5", "WO-000004", 4, True)]
    assert not any(r.renumbered for r in billing.repair_order_ids(repaired.select(ledger.columns)).collect())
