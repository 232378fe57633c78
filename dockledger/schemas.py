"""Declared schemas of every table the engine reads or writes.

Inputs are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType(), T.BinaryType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_CATALOG = _struct(("customer", S))

FEE_CATALOG = _struct(("department", S), ("dept_rank", I), ("fee_type", S))

SUBMISSIONS = _struct(
    ("submission_id", L),
    ("submitted_at", TS),
    ("customer", S),
    ("reference_number", S),
    ("carrier_type", S),
    ("notes", S),
    ("file_name", S),
)

FEE_LINES = _struct(
    ("submission_id", L),
    ("department", S),
    ("add_seq", L),
    ("fee_type", S),
    ("quantity", L),
)

ATTACHMENTS = _struct(("submission_id", L), ("file_name", S), ("content", B))

DRAFT_EVENTS = _struct(
    ("session_id", L),
    ("event_seq", L),
    ("event_time", TS),
    ("kind", S),
    ("customer", S),
    ("reference_number", S),
    ("carrier_type", S),
    ("notes", S),
    ("file_name", S),
    ("department", S),
    ("fee_type", S),
    ("quantity", L),
)

# The ten columns of the original workbook, in workbook order.
LEDGER_VALUE_COLUMNS = [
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
]

# Ledger rows as produced by intake (no batch yet).
LEDGER_ROW = _struct(
    ("submitted_at", TS),
    ("work_order_id", S),
    ("reference_number", S),
    ("department", S),
    ("customer", S),
    ("carrier_type", S),
    ("fee_type", S),
    ("quantity", L),
    ("notes", S),
    ("file_link", S),
    ("wo_number", L),
    ("line_no", I),
    ("submission_id", L),
)

# The stored ledger: intake rows plus the append batch they were written by.
LEDGER = T.StructType(LEDGER_ROW.fields + [T.StructField("batch_id", L, True)])

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

LEDGER_WORKBOOKS = _struct(("file_name", S), ("modified_at", TS), ("content", B))

VERDICTS = _struct(("submission_id", L), ("status", S), ("message", S), ("work_order_id", S))

REJECTED_LINES = T.StructType(FEE_LINES.fields + [T.StructField("reason", S, True)])

# Headers of the original workbook, mapped to ledger columns (workbook order).
WORKBOOK_HEADERS = [
    ("Timestamp", "submitted_at"),
    ("Work Order ID", "work_order_id"),
    ("Reference Number", "reference_number"),
    ("Department", "department"),
    ("Customer", "customer"),
    ("SPD/LTL", "carrier_type"),
    ("Fee Type", "fee_type"),
    ("Quantity", "quantity"),
    ("Notes", "notes"),
    ("File Link", "file_link"),
]

TABLES = {
    "customer_catalog": CUSTOMER_CATALOG,
    "fee_catalog": FEE_CATALOG,
    "submissions": SUBMISSIONS,
    "fee_lines": FEE_LINES,
    "attachments": ATTACHMENTS,
    "draft_events": DRAFT_EVENTS,
    "ledger_entries": LEDGER,
    "ledger_workbooks": LEDGER_WORKBOOKS,
}
