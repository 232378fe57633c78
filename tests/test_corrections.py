"""Charges recovered from values that are wrong in letter case or white space only."""

import datetime as dt

from dockledger.operators.corrections import recoverable_fee_lines
from dockledger.schemas import FEE_LINES, SUBMISSIONS

AT = dt.datetime(2024, 1, 2)


def test_only_clear_corrections_are_made(spark):
    # Made-up catalogs: "Big Box" and "BIG BOX" differ in case only.
    customers = spark.createDataFrame([("CUS1",), ("Big Box",), ("BIG BOX",)], "customer string")
    fees = spark.createDataFrame([("Shipping", 2, "Wrap Pallet"), ("Shipping", 2, "Label")], "department string, dept_rank int, fee_type string")
    headers = {1: ("CUS1", "R", "SPD"), 2: (" cus1　", "R", "ltl "), 3: ("big box", "R", "SPD"), 4: ("CUS1", " ", "spd"), 5: ("Big Box", "R", "Air"), 6: (None, "R", "SPD"),
               7: ("BIG BOX", "R", "spd")}
    submissions = spark.createDataFrame([(i, AT, c, r, t, None, None) for i, (c, r, t) in headers.items()] * 2, SUBMISSIONS)
    good = [(i, "Shipping", 1, "Label", 3) for i in headers]
    odd = [(1, "shipping", 2, "wrap\t  PALLET ", 1), (1, "Shipping", 3, "Wrap Pallets", 1), (1, "Shipping", 4, "label", 0), (2, " Shipping", 5, "Label", 2), (9, "shipping", 1, "Label", 1)]
    found = recoverable_fee_lines(submissions, spark.createDataFrame([*good, *odd, *odd], FEE_LINES), customers, fees).collect()
    assert sorted(map(tuple, found)) == [
        (1, 2, "CUS1", "SPD", "Shipping", "Wrap Pallet", 1, ["department", "fee_type"]),
        (2, 1, "CUS1", "LTL", "Shipping", "Label", 3, ["customer", "carrier_type"]),
        (2, 5, "CUS1", "LTL", "Shipping", "Label", 2, ["customer", "carrier_type", "department"]),
        (7, 1, "BIG BOX", "SPD", "Shipping", "Label", 3, ["carrier_type"]),
    ]


def test_orders_and_lines_are_not_broadcast(spark, scratch):
    # Made-up tables: their files are small, as those of well compressed tables are.
    spark.createDataFrame([("CUS1",)], "customer string").write.parquet(f"{scratch}/customers")
    spark.createDataFrame([("Shipping", 2, "Label")], "department string, dept_rank int, fee_type string").write.parquet(f"{scratch}/fees")
    spark.createDataFrame([(1, AT, "cus1", "R", "SPD", None, None)], SUBMISSIONS).write.parquet(f"{scratch}/submissions")
    spark.createDataFrame([(1, "Shipping", 1, "Label", 3)], FEE_LINES).write.parquet(f"{scratch}/lines")
    tables = [spark.read.parquet(f"{scratch}/{name}") for name in ("submissions", "lines", "customers", "fees")]
    found = recoverable_fee_lines(*tables)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin [submission_id") == 1
    assert [r.customer for r in found.collect()] == ["CUS1"]
