"""Workbook import on a hand-built file, quarantine reasons, and the export round trip."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from dockledger.schemas import LEDGER, LEDGER_VALUE_COLUMNS
from dockledger.sources import workbooks as W
from dockledger.sources import xlsx

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _hand_built() -> bytes:
    """A workbook written the way spreadsheet programs do: shared strings, skipped cells, numbers."""
    shared = ["Timestamp", "Work Order ID", "Reference Number", "Department", "Customer", "SPD/LTL", "Fee Type",
              "Quantity", "Notes", "File Link", "Invoiced", "2022-01-01 08:00:00", "WO-000001", "Receiving",
              "CUS100", "LTL", "Wrap Pallet", "yes", "00123", "five", "WO-abc", "2022-13-01 08:00:00"]
    sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in shared)

    def s(ref, i):
        return f'<c r="{ref}" t="s"><v>{i}</v></c>'

    def n(ref, v):
        return f'<c r="{ref}"><v>{v}</v></c>'

    header = "".join(s(f"{c}1", i) for i, c in enumerate("ABCDEFGHIJK"))
    rows = [
        f'<row r="1">{header}</row>',
        # Numeric reference cell, skipped notes and link cells, extra column.
        f'<row r="2">{s("A2", 11)}{s("B2", 12)}{n("C2", "4500123")}{s("D2", 13)}{s("E2", 14)}{s("F2", 15)}'
        f'{s("G2", 16)}{n("H2", "3")}{s("K2", 17)}</row>',
        # Text reference with leading zeros, quantity written as 5.0, inline note with an escape.
        f'<row r="3">{s("A3", 11)}{s("B3", 12)}{s("C3", 18)}{s("D3", 13)}{s("E3", 14)}{s("F3", 15)}{s("G3", 16)}'
        f'{n("H3", "5.0")}<c r="I3" t="inlineStr"><is><t>line_x000D_two</t></is></c></row>',
        '<row r="4"></row>',
        f'<row r="5">{s("A5", 11)}{s("B5", 12)}{s("C5", 18)}{s("H5", 19)}</row>',
        f'<row r="6">{s("A6", 11)}{s("B6", 20)}{n("H6", "1")}</row>',
        f'<row r="7">{s("A7", 21)}{s("B7", 12)}{n("H7", "1")}</row>',
        f'<row r="8">{s("A8", 11)}{s("B8", 12)}</row>',
    ]
    sheet = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>{"".join(rows)}</sheetData></worksheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
    return buf.getvalue()


def _table(spark, files):
    t = dt.datetime(2023, 1, 1)
    return spark.createDataFrame([(n, t, c) for n, c in files], "file_name string, modified_at timestamp_ntz, content binary")


def test_hand_built_workbook(spark):
    good = _hand_built()
    header_only = xlsx.build_workbook([h for h, _ in W.WORKBOOK_HEADERS], [], set())
    files = [("a.xlsx", good), ("cut.xlsx", good[: len(good) // 2]), ("empty.xlsx", header_only)]
    raw = W.parse_workbooks(_table(spark, files))
    rows, quarantine = W.import_workbooks(raw)
    got = {r.source_row: r for r in rows.collect()}
    assert sorted(got) == [1, 2]
    assert got[1].reference_number == "4500123" and got[1].quantity == 3 and got[1].notes == "" and got[1].file_link == ""
    assert got[2].reference_number == "00123" and got[2].quantity == 5 and got[2].notes == "line\rtwo"
    assert got[1].submitted_at == dt.datetime(2022, 1, 1, 8, 0, 0) and got[1].wo_number == 1
    q = {(r.source_file, r.source_row): (r.reason, r.raw_id) for r in quarantine.collect()}
    assert q == {
        ("a.xlsx", 4): ("BAD_QUANTITY", "WO-000001"),
        ("a.xlsx", 5): ("BAD_ID", "WO-abc"),
        ("a.xlsx", 6): ("BAD_TIMESTAMP", "WO-000001"),
        ("a.xlsx", 7): ("BAD_QUANTITY", "WO-000001"),
        ("cut.xlsx", None): ("UNREADABLE_FILE", ""),
    }
    nxt = {r.source_file: r.next_id for r in W.next_id_last_row(raw).collect()}
    assert nxt == {"a.xlsx": "WO-000002", "empty.xlsx": "WO-000001"}


def test_round_trip_keeps_awkward_text(spark):
    t = dt.datetime(2023, 5, 6, 7, 8, 9)
    # Made-up ledger rows with texts a workbook can mangle.
    texts = ["00123", "=1+1", "line\nbreak", "cr\rhere", "ctl\x01x", "_x0041_", "日本語 テキスト", "  padded  ", "a&b<c>"]
    rows = [
        (t, "WO-%06d" % (i + 1), txt, "Shipping", "CUS/../1", "SPD", txt, 10**12 + i, txt, "", i + 1, 1, None, 1)
        for i, txt in enumerate(texts)
    ]
    ledger = spark.createDataFrame(rows, LEDGER)
    books = W.export_workbooks(ledger, max_rows=4)
    assert sorted((r.sheet_part, r.n_rows) for r in books.collect()) == [(1, 4), (2, 4), (3, 1)]
    back = W.read_all_rows(W.parse_workbooks(W.as_workbook_table(books)))
    a = ledger.select(*LEDGER_VALUE_COLUMNS)
    b = back.select(*LEDGER_VALUE_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    order = [r.work_order_id for r in back.orderBy("source_file", "source_row").collect()]
    assert order == ["WO-%06d" % (i + 1) for i in range(len(texts))]


def test_written_files_read_back(spark, scratch):
    t = dt.datetime(2023, 5, 6, 7, 8, 9)
    rows = [(t, "WO-000001", "R", "Receiving", c, "SPD", "F", 1, "", "", 1, 1, None, 1) for c in ["A", "B", "A"]]
    books = W.export_workbooks(spark.createDataFrame(rows, LEDGER))
    written = W.write_workbook_files(books, f"{scratch}/files").collect()
    assert len(written) == 2 and all(r.n_bytes > 0 for r in written)
    table = W.read_workbook_files(spark, f"{scratch}/files")
    rows_back, _ = W.import_workbooks(W.parse_workbooks(table))
    assert rows_back.groupBy("customer").count().orderBy("customer").collect()[0]["count"] == 2
    assert rows_back.where(F.col("customer") == "B").count() == 1


def test_migration_renumbers_each_file_after_the_ledger(spark, scratch):
    from dockledger.plans.migration import migrate_workbooks
    from dockledger.sources.ledger_store import LedgerStore

    t0, t1, t2 = dt.datetime(2021, 1, 1, 9), dt.datetime(2021, 1, 2, 9), dt.datetime(2021, 1, 3, 9)
    # Two made-up old workbooks (one per customer) that both restart their ids at WO-000001.
    old = [
        (t1, "WO-000001", "R1", "Receiving", "A", "SPD", "F1", 1, "", "", 1, 1, None, 1),
        (t1, "WO-000001", "R1", "Shipping", "A", "SPD", "F2", 2, "", "", 1, 2, None, 1),
        (t2, "WO-000002", "R2", "Receiving", "A", "LTL", "F1", 3, "", "", 2, 1, None, 1),
        (t0, "WO-000001", "R9", "Crossdock", "B", "SPD", "F3", 4, "", "", 1, 1, None, 1),
        (t2, "WO-000001", "R9", "Crossdock", "B", "SPD", "F3", 5, "", "", 1, 2, None, 1),
    ]
    books = W.as_workbook_table(W.export_workbooks(spark.createDataFrame(old, LEDGER)))
    # A file that is not a workbook at all, made up for the test.
    broken = _table(spark, [("broken.xlsx", b"not a zip archive")])
    stored = [(t0, "WO-000007", "X", "Receiving", "A", "SPD", "F1", 1, "", "", 7, 1, 11, 3)]
    store = LedgerStore(spark, f"{scratch}/ledger", earlier=spark.createDataFrame(stored, LEDGER))
    out = migrate_workbooks(spark, books.unionByName(broken), store, f"{scratch}/work")

    got = sorted(
        (r.customer, r.quantity, r.old_id, r.work_order_id, r.wo_number, r.line_no, r.batch_id, r.submission_id)
        for r in out.collect()
    )
    # B's order starts earliest, then A's first order, then A's second; numbering continues after 7.
    assert got == [
        ("A", 1, "WO-000001", "WO-000009", 9, 1, 4, None),
        ("A", 2, "WO-000001", "WO-000009", 9, 2, 4, None),
        ("A", 3, "WO-000002", "WO-000010", 10, 1, 4, None),
        ("B", 4, "WO-000001", "WO-000008", 8, 1, 4, None),
        ("B", 5, "WO-000001", "WO-000008", 8, 2, 4, None),
    ]
    assert sorted(r.wo_number for r in store.batch(4).collect()) == [8, 8, 9, 9, 10]
    q = spark.read.parquet(f"{scratch}/work/quarantine").collect()
    assert [(r.source_file, r.reason) for r in q] == [("broken.xlsx", "UNREADABLE_FILE")]


def test_copies_of_an_order_are_merged(spark):
    from dockledger.plans.migration import merge_workbooks

    t = dt.datetime(2022, 1, 1)

    def rows(name, order, *notes):
        return [(name, i, t, order, "R", "D", "C", "SPD", "F", 1, note, None, 1) for i, note in enumerate(notes, 1)]

    # Made-up files: b holds a's first order in another row order; c has one row more, d a null where b has text.
    table = (rows("b", "WO-1", "x", "y", "y") + rows("a", "WO-1", "y", "x", "y") + rows("c", "WO-1", "y", "x", "y", "y")
             + rows("d", "WO-1", "y", "x", None) + rows("d", "WO-2", "x", "y", "y"))
    merged = merge_workbooks(spark.createDataFrame(table, W.IMPORT_SCHEMA))
    assert merged.columns == [*W.IMPORT_COLUMNS, "n_files"]
    groups = {(r.source_file, r.work_order_id): (r.n_rows, r.n_files) for r in merged.groupBy("source_file", "work_order_id", "n_files").agg(F.count("*").alias("n_rows")).collect()}
    assert groups == {("a", "WO-1"): (3, 2), ("c", "WO-1"): (4, 1), ("d", "WO-1"): (3, 1), ("d", "WO-2"): (3, 1)}
