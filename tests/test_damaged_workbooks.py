"""Workbooks with made-up damage: every good row is imported, and every bad item gets a reason."""

import io
import tracemalloc
import zipfile

import pandas as pd

from dockledger.schemas import WORKBOOK_HEADERS
from dockledger.sources import workbooks as wb
from dockledger.sources import xlsx

HEADER = [h for h, _ in WORKBOOK_HEADERS]
QUANTITY = [c for _, c in WORKBOOK_HEADERS].index("quantity")


def _book(quantity, note="ok"):
    values = {"submitted_at": "2022-01-02 03:04:05", "work_order_id": "WO-000001", "quantity": quantity, "notes": note}
    return xlsx.build_workbook(HEADER, [[values.get(c, "x") for _, c in WORKBOOK_HEADERS]], numeric={QUANTITY})


def _changed(book, old, new):
    source, out = zipfile.ZipFile(io.BytesIO(book)), io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name in source.namelist():
            z.writestr(name, source.read(name).replace(old, new))
    return out.getvalue()


def test_bad_items_do_not_stop_the_import(spark):
    good = _book(2**53 + 1)
    at = (info := zipfile.ZipFile(io.BytesIO(good)).getinfo("xl/worksheets/sheet1.xml")).header_offset + 30 + len(info.filename)
    files = {"good": good, "huge": _changed(_book(77), b"77", b"1e20"), "half": _changed(_book(3, "mark"), b"mark", b"_xD800_"),
             "damaged": good[:at] + b"\xff" * 40 + good[at + 40:], "none": None}
    table = spark.createDataFrame([(k, v) for k, v in files.items()], "file_name string, content binary")
    rows, quarantine = wb.import_workbooks(wb.parse_workbooks(table))
    assert {(r.source_file, r.quantity, r.notes) for r in rows.collect()} == {("good", 2**53 + 1, "ok"), ("half", 3, "�")}
    assert {(r.source_file, r.reason) for r in quarantine.collect()} == {("huge", "BAD_QUANTITY"), ("damaged", "UNREADABLE_FILE"), ("none", "UNREADABLE_FILE")}


def test_files_are_written_to_plain_paths_and_uris(spark, scratch):
    books = spark.createDataFrame([("a.xlsx", b"1"), ("b.xlsx", b"22")], "file_name string, content binary")
    for root in (f"{scratch}/plain", f"file:{scratch}/uri", f"file://{scratch}/full"):
        assert {(r.file_name, r.n_bytes) for r in wb.write_workbook_files(books, root).collect()} == {("a.xlsx", 1), ("b.xlsx", 2)}
        assert wb.read_workbook_files(spark, root).count() == 2


def test_long_sheets_are_read_and_written_in_slices(spark, monkeypatch):
    rows = [["2022-01-02 03:04:05", "WO-000001", "x", "x", "x", "x", "x", n + 1, f"note {n}", ""] for n in range(25)]
    good = xlsx.build_workbook(HEADER, (row for row in rows), numeric={QUANTITY})
    late_fault = _changed(good, b"note 24</t>", b"note 24</u>")
    monkeypatch.setattr(wb, "SLICE_ROWS", 10)
    frames = list(wb._parse_batch([pd.DataFrame({"file_name": ["good", "late", "again"], "content": [good, late_fault, good]})]))
    assert [(f.source_file[0], len(f)) for f in frames] == [("good", 10), ("good", 10), ("good", 5), ("late", 1), *[("again", n) for n in (10, 10, 5)]]
    assert frames[3].file_error[0].startswith("UNREADABLE_FILE")
    assert [n for f in frames[:3] for n in f.raw_notes] == [row[8] for row in rows]


def test_reading_a_sheet_drops_the_rows_behind_it():
    book = xlsx.build_workbook(HEADER, ([None] * 8 + ["x" * 100, None] for _ in range(60_000)), numeric={QUANTITY})
    tracemalloc.start()
    assert sum(1 for _ in xlsx.read_first_sheet(book)) == 60_001
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2_000_000 + len(book)
