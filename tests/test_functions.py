"""Hand-written cases for the scalar rules: ids, the blank rule, stamps and links."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockledger.functions import stamps
from dockledger.functions import attachment_path, file_stamp, format_work_order_id, is_blank, ledger_stamp
from dockledger.functions import parse_work_order_id, py_strip, truncate_to_seconds

PARSE_CASES = [
    ("WO-000041", 41),
    ("X-5", 5),
    ("WO-12-x", 12),
    ("wo-000004", 4),
    ("WO-000003 ", 3),
    ("WO- 7", 7),
    ("WO-+8", 8),
    ("WO--5", None),
    ("-5", 5),
    ("WO-abc", None),
    ("WO-1_0", None),
    ("WO-1 0", None),
    ("WO", None),
    ("", None),
    (None, None),
    ("WO-99999999999999999999", None),
]


def test_parse_work_order_id(spark):
    df = spark.createDataFrame(PARSE_CASES, "id string, expected bigint")
    got = df.select("id", "expected", parse_work_order_id(F.col("id")).alias("n")).collect()
    for r in got:
        assert r.n == r.expected, r.id


def test_format_work_order_id(spark):
    df = spark.createDataFrame([(1,), (41,), (999999,), (1000000,), (None,)], "n bigint")
    got = [r.i for r in df.select(format_work_order_id(F.col("n")).alias("i")).collect()]
    assert got == ["WO-000001", "WO-000041", "WO-999999", "WO-1000000", None]


# Made-up reference texts covering each whitespace class.
BLANK_CASES = [
    ("", True),
    ("   ", True),
    ("\t\u00a0", True),
    ("\u001f", True),
    ("\u3000 \u0085\u2028", True),
    ("\u200b", False),
    (" PO-1 ", False),
    ("PO-1", False),
    (None, True),
]


@pytest.mark.parametrize("text,expected", BLANK_CASES)
def test_blank_rule_matches_python_strip(spark, text, expected):
    if text is not None:
        assert (text.strip() == "") == expected
    df = spark.createDataFrame([(text,)], "r string")
    assert df.select(is_blank(F.col("r")).alias("b")).first().b == expected


def test_py_strip(spark):
    df = spark.createDataFrame([("  po-1001\n",), ("a b",)], "r string")
    assert [r.s for r in df.select(py_strip(F.col("r")).alias("s")).collect()] == ["po-1001", "a b"]


def test_truncate_never_rounds_and_stamps(spark):
    ts = dt.datetime(2024, 3, 5, 14, 7, 9, 999999)
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    r = df.select(
        truncate_to_seconds(F.col("t")).alias("t0"),
        ledger_stamp(truncate_to_seconds(F.col("t"))).alias("a"),
        file_stamp(truncate_to_seconds(F.col("t"))).alias("b"),
    ).first()
    assert r.t0 == dt.datetime(2024, 3, 5, 14, 7, 9)
    assert r.a == "2024-03-05 14:07:09" and r.b == "20240305_140709"
    assert dict(df.select(truncate_to_seconds(F.col("t")).alias("x")).dtypes)["x"] == "timestamp_ntz"


def test_attachment_path_keeps_name_bytes(spark):
    ts = dt.datetime(2024, 3, 5, 14, 7, 9, 500000)
    rows = [(ts, "bol.pdf"), (ts, "../a\\b %20é.pdf"), (ts, ""), (ts, None)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, f string")
    got = [r.l for r in df.select(attachment_path(F.col("t"), F.col("f")).alias("l")).collect()]
    assert got == ["uploads/20240305_140709_bol.pdf", "uploads/20240305_140709_../a\\b %20é.pdf", "", ""]


def test_stamps_ignore_the_session_time_zone(spark):
    """02:30 on this day does not exist in New York."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00.25' AS ts").select(
            stamps.ledger_stamp(F.col("ts")), stamps.attachment_path(F.col("ts"), F.lit("a.pdf"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2024-03-10 02:30:00", "uploads/20240310_023000_a.pdf")
