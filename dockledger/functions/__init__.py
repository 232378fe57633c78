"""Column expressions: blank rule, work order ids, time stamps and file links."""

from dockledger.functions.ids import format_work_order_id, parse_work_order_id
from dockledger.functions.stamps import attachment_path, file_stamp, ledger_stamp, truncate_to_seconds
from dockledger.functions.text import NON_BLANK_CLASS, PY_WHITESPACE_CLASS, is_blank, py_strip

__all__ = [
    "NON_BLANK_CLASS",
    "PY_WHITESPACE_CLASS",
    "attachment_path",
    "file_stamp",
    "format_work_order_id",
    "is_blank",
    "ledger_stamp",
    "parse_work_order_id",
    "py_strip",
    "truncate_to_seconds",
]
