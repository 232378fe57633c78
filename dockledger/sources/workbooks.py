"""Bulk import and export of ledger workbooks (xlsx).

Import: a table of files (file_name, modified_at, content) is parsed one file
per Arrow batch row in ``mapInPandas`` (the only Python step); typing, id
parsing and the quarantine rules are Spark expressions.  Export: ledger rows
get their position inside their customer (skew-safe, see
``ordering.ordered_positions``), are cut into parts below the sheet row limit,
and each part is packed into one workbook as its sorted rows come in.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import count, groupby, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.config import file_system
from dockledger.functions.ids import format_work_order_id, parse_work_order_id
from dockledger.functions.stamps import ledger_stamp
from dockledger.operators.ordering import ordered_positions
from dockledger.schemas import WORKBOOK_HEADERS
from dockledger.sources import xlsx

_RAW_FIELDS = [col for _, col in WORKBOOK_HEADERS]

RAW_SCHEMA = (
    "source_file string, source_row bigint, file_error string, has_rows boolean, "
    + ", ".join(f"raw_{c} string" for c in _RAW_FIELDS)
    + ", qty_whole bigint, qty_numeric boolean"
)

_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


SLICE_ROWS = 50_000


def _sheet_rows(content: bytes) -> Iterator[tuple[int, dict]]:
    """The rows of a workbook, of which none is given out before all are known to be readable.

    Only ``SLICE_ROWS`` of them are held.  A longer sheet is read once to its end and then again.
    """
    rows = xlsx.read_first_sheet(content)
    first = list(islice(rows, SLICE_ROWS))
    if len(first) < SLICE_ROWS:
        return iter(first)
    for _ in rows:
        pass
    return xlsx.read_first_sheet(content)


def _parse_batch(batches):
    """Frames of at most ``SLICE_ROWS`` rows, file by file."""
    header_to_col = dict(WORKBOOK_HEADERS)
    cols = ["source_file", "source_row", "file_error", "has_rows"] + [f"raw_{c}" for c in _RAW_FIELDS] + [
        "qty_whole",
        "qty_numeric",
    ]
    for pdf in batches:
        for name, content in zip(pdf["file_name"], pdf["content"]):
            error = None
            try:
                rows = _sheet_rows(bytes(content) if content is not None else b"")
            except xlsx.UnreadableWorkbook as e:
                rows, error = iter(()), f"UNREADABLE_FILE: {e}"
            _, header_cells = next(rows, (0, {}))
            positions = {}
            for idx, cell in header_cells.items():
                col = header_to_col.get(xlsx.cell_text(cell))
                if col and col not in positions:
                    positions[col] = idx
            empty = True
            while out := [_record(name, row_no, cells, positions) for row_no, cells in islice(rows, SLICE_ROWS)]:
                empty = False
                yield _frame(out, cols)
            if empty:  # unreadable, or nothing below the header
                yield _frame([[name, None, error, False] + [None] * (len(_RAW_FIELDS) + 2)], cols)


def _record(name: str, row_no: int, cells: dict, positions: dict[str, int]) -> list:
    vals = [xlsx.cell_text(cells.get(positions[c])) if c in positions else "" for c in _RAW_FIELDS]
    q = cells.get(positions["quantity"]) if "quantity" in positions else None
    q_num = bool(q and q[0])
    return [name, row_no - 1, None, True, *vals, xlsx.whole_number(q[1]) if q_num else None, q_num]


def _frame(rows: list, cols: list[str]) -> pd.DataFrame:
    """Whole numbers beside nulls would become floats and lose digits, so their type is set."""
    frame = pd.DataFrame(rows, columns=cols, dtype=object)
    return frame.astype({"source_row": "Int64", "qty_whole": "Int64"})


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Raw cells of every data row of every file, plus one row per unreadable or empty file."""
    files = workbooks.select("file_name", "content")
    return files.mapInPandas(_parse_batch, RAW_SCHEMA)


def _typed(raw: DataFrame) -> DataFrame:
    ts_text = F.col("raw_submitted_at")
    ts = F.when(ts_text.rlike(_STAMP), ts_text.try_cast("timestamp_ntz"))
    wo = parse_work_order_id(F.col("raw_work_order_id"))
    qty = F.col("qty_whole")
    reason = (
        F.when(wo.isNull(), F.lit("BAD_ID"))
        .when(ts.isNull(), F.lit("BAD_TIMESTAMP"))
        .when(qty.isNull() | (qty < 1), F.lit("BAD_QUANTITY"))
    )
    return raw.select(
        "source_file",
        "source_row",
        ts.alias("submitted_at"),
        F.col("raw_work_order_id").alias("work_order_id"),
        F.col("raw_reference_number").alias("reference_number"),
        F.col("raw_department").alias("department"),
        F.col("raw_customer").alias("customer"),
        F.col("raw_carrier_type").alias("carrier_type"),
        F.col("raw_fee_type").alias("fee_type"),
        qty.alias("quantity"),
        F.col("raw_notes").alias("notes"),
        F.col("raw_file_link").alias("file_link"),
        wo.alias("wo_number"),
        reason.alias("reason"),
    )


IMPORT_COLUMNS = [
    "source_file",
    "source_row",
    "submitted_at",
    "work_order_id",
    "reference_number",
    "department",
    "customer",
    "carrier_type",
    "fee_type",
    "quantity",
    "notes",
    "file_link",
    "wo_number",
]


IMPORT_SCHEMA = ("source_file string, source_row long, submitted_at timestamp_ntz, work_order_id string, reference_number string, department string, "
                 "customer string, carrier_type string, fee_type string, quantity long, notes string, file_link string, wo_number long")


def import_workbooks(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) from :func:`parse_workbooks` output."""
    data = raw.where(F.col("has_rows"))
    typed = _typed(data)
    rows = typed.where(F.col("reason").isNull()).select(*IMPORT_COLUMNS)
    bad_rows = typed.where(F.col("reason").isNotNull()).select(
        "source_file", "source_row", "reason", F.coalesce("work_order_id", F.lit("")).alias("raw_id")
    )
    bad_files = raw.where(F.col("file_error").isNotNull()).select(
        "source_file", F.lit(None).cast("bigint").alias("source_row"), F.lit("UNREADABLE_FILE").alias("reason"),
        F.lit("").alias("raw_id"),
    )
    return rows, bad_files.unionByName(bad_rows)


def read_all_rows(raw: DataFrame) -> DataFrame:
    """Every data row as read, bad ones included (no quarantine)."""
    return _typed(raw.where(F.col("has_rows"))).select(*IMPORT_COLUMNS)


def next_id_last_row(raw: DataFrame) -> DataFrame:
    """Per readable file, the id the form would issue next: its last parseable row's number plus one."""
    readable = raw.where(F.col("file_error").isNull())
    wo = parse_work_order_id(F.col("raw_work_order_id"))
    last = readable.groupBy(F.col("source_file")).agg(
        F.max(F.when(F.col("has_rows") & wo.isNotNull(), F.struct(F.col("source_row"), wo.alias("n")))).alias("_last")
    )

    nxt = (F.coalesce(F.col("_last")["n"], F.lit(0)) + 1).cast("bigint")
    return last.select("source_file", nxt.alias("next_number"), format_work_order_id(nxt).alias("next_id"))


# ---- export ----------------------------------------------------------------------------

EXPORT_SCHEMA = "customer string, sheet_part int, n_rows bigint, content binary"


def _build_books(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One workbook for each run of rows of the same customer and part, packed while the rows are read."""
    header, quantity = [h for h, _ in WORKBOOK_HEADERS], _RAW_FIELDS.index("quantity")
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (customer, part), book in groupby(rows, lambda row: row[:2]):
        n = count()  # moves on with each row that is written
        content = xlsx.build_workbook(header, (row[2:] for row, _ in zip(book, n)), numeric={quantity})
        yield pa.RecordBatch.from_arrays([pa.array([customer], pa.string()), pa.array([part], pa.int32()), pa.array([next(n)], pa.int64()),
                                          pa.array([content], pa.binary())], ["customer", "sheet_part", "n_rows", "content"])


def export_workbooks(ledger: DataFrame, max_rows: int = xlsx.MAX_DATA_ROWS) -> DataFrame:
    """One workbook per customer and part: customer, sheet_part, n_rows, file_name, content.

    Rows are in ledger order (wo_number, line_no; null numbers last, then by
    time and id); a customer with more rows than a sheet holds is split into
    numbered parts.  Tasks hold the packed file only, not its rows.
    """
    order = [
        F.col("wo_number").asc_nulls_last(),
        F.col("line_no").asc_nulls_last(),
        F.col("submitted_at").asc_nulls_last(),
        F.col("work_order_id").asc_nulls_last(),
    ] + [F.col(c).asc_nulls_last() for c in ["reference_number", "department", "carrier_type", "fee_type", "quantity",
                                               "notes", "file_link", "batch_id", "submission_id"]]
    slim = ledger.select(
        "customer", "wo_number", "line_no", "submitted_at", "work_order_id", "reference_number", "department",
        "carrier_type", "fee_type", "quantity", "notes", "file_link", "batch_id", "submission_id",
    )
    pos = ordered_positions(slim, order, group_cols=["customer"], pos_col="_pos")
    parts = pos.withColumn("sheet_part", (((F.col("_pos") - 1) / F.lit(max_rows)).cast("int") + 1))
    values = [
        (ledger_stamp(F.col("submitted_at")) if c == "submitted_at" else F.col(c)).alias(f"_v_{c}") for c in _RAW_FIELDS
    ]
    sheet = ["customer", "sheet_part"]
    ready = parts.repartition(*sheet).sortWithinPartitions(*sheet, "_pos").select(*sheet, *values)
    books = ready.mapInArrow(_build_books, EXPORT_SCHEMA)
    return books.withColumn("file_name", workbook_file_name(F.col("customer"), F.col("sheet_part")))


def workbook_file_name(customer, part):
    """A file name safe on any filesystem: a cleaned prefix of the customer, a hash and the part."""
    cleaned = F.substring(F.regexp_replace(F.coalesce(customer, F.lit("null")), "[^A-Za-z0-9_-]", "_"), 1, 40)
    digest = F.sha2(F.coalesce(customer, F.lit("\u0000null")), 256)
    return F.format_string("ledger_%s_%s_part%04d.xlsx", cleaned, digest, part)


def as_workbook_table(books: DataFrame, modified_at=None) -> DataFrame:
    """Exported workbooks in the shape of an imported workbook table."""
    ts = modified_at if modified_at is not None else F.localtimestamp()
    return books.select("file_name", ts.cast("timestamp_ntz").alias("modified_at"), "content")


def _write_files(root: str):
    def write(batches):
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(root)
        fs.create_dir(base, recursive=True)
        for pdf in batches:
            sizes = []
            for name, content in zip(pdf["file_name"], pdf["content"]):
                data = bytes(content)
                tmp = f"{base}/.{name}.{hashlib.sha1(data).hexdigest()[:8]}.tmp"
                with fs.open_output_stream(tmp) as f:
                    f.write(data)
                fs.move(tmp, f"{base}/{name}")
                sizes.append(len(data))
            yield pd.DataFrame({"file_name": pdf["file_name"], "n_bytes": sizes})

    return write


def write_workbook_files(books: DataFrame, root: str) -> DataFrame:
    """Write each workbook as its own file under ``root``; returns file_name, n_bytes (lazy)."""
    path, fs = file_system(books.sparkSession, root)
    uri = re.sub(r"^file:/(?!/)", "file:///", fs.makeQualified(path).toString())
    return books.select("file_name", "content").mapInPandas(_write_files(uri), "file_name string, n_bytes bigint")


def read_workbook_files(spark: SparkSession, root: str) -> DataFrame:
    """A folder of .xlsx files as a workbook table (file_name, modified_at, content)."""
    bf = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(root)
    return bf.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )
