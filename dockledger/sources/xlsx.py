"""Minimal reading and writing of one flat xlsx sheet, used inside Spark tasks.

Only what a ledger workbook needs: the first sheet's cells as text or number,
shared and inline strings, skipped cells, and Excel's ``_xHHHH_`` escapes for
characters XML cannot carry.  Files are handled one per call; Spark spreads the
files over tasks.
"""

from __future__ import annotations

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Rows per sheet in the xlsx format, less the header row.
MAX_DATA_ROWS = 1_048_575

_ESCAPE_IN = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


class UnreadableWorkbook(Exception):
    """The bytes are not a workbook with a readable first sheet."""


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _unescape(s: str) -> str:
    """Text with ``_xHHHH_`` read as characters; halves of a surrogate pair that stand alone become U+FFFD."""
    s = _ESCAPE_IN.sub(lambda m: chr(int(m.group(1), 16)), s)
    return s.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _text_of(elem) -> str:
    """Concatenated text of an ``<si>`` or ``<is>`` element, skipping phonetic runs."""
    parts = []
    for child in elem:
        tag = child.tag
        if tag == NS + "t":
            parts.append(child.text or "")
        elif tag == NS + "r":
            for t in child.iter(NS + "t"):
                parts.append(t.text or "")
    return _unescape("".join(parts))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    names = set(z.namelist())
    try:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheets = wb.find(NS + "sheets")
        first = sheets[0] if sheets is not None and len(sheets) else None
        rid = first.get(REL_NS + "id") if first is not None else None
        if rid and "xl/_rels/workbook.xml.rels" in names:
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            for rel in rels.iter(PKG_REL_NS + "Relationship"):
                if rel.get("Id") == rid:
                    target = rel.get("Target", "")
                    path = target.lstrip("/") if target.startswith("/") else "xl/" + target
                    if path in names:
                        return path
    except (KeyError, ET.ParseError, IndexError) as e:
        raise UnreadableWorkbook(str(e)) from e
    if "xl/worksheets/sheet1.xml" in names:
        return "xl/worksheets/sheet1.xml"
    raise UnreadableWorkbook("no worksheet")


def _number_text(v: str) -> str:
    """A numeric cell as text: whole numbers as their integer digits."""
    try:
        d = Decimal(v)
    except InvalidOperation:
        return v
    if d.is_finite() and d.adjusted() < 30 and d == d.to_integral_value():
        return str(int(d))
    return v


def whole_number(v: str):
    """A numeric cell's value as an int when it is a whole number that fits a bigint, else None."""
    try:
        d = Decimal(v)
    except InvalidOperation:
        return None
    if d.is_finite() and abs(d) < 2**63 and d == d.to_integral_value():
        return int(d)
    return None


_BROKEN = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, ET.ParseError, EOFError, OSError, LookupError, ValueError, RuntimeError)


def read_first_sheet(content: bytes) -> Iterator[tuple[int, dict]]:
    """Yield ``(sheet_row_number, {column_index: (is_number, text)})`` for every non-empty row.

    Rows are unpacked one after the other, so only the file and its shared strings are held.  Raises
    :class:`UnreadableWorkbook` when the file is not a readable workbook, which may show after some rows only.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            shared = []
            if "xl/sharedStrings.xml" in z.namelist():
                shared = [_text_of(el) for el in _elements(z, "xl/sharedStrings.xml", "si")]
            next_row = 1
            for el in _elements(z, _first_sheet_path(z), "row"):
                number = el.get("r")
                row_no = int(number) if number else next_row
                next_row = row_no + 1
                cells = _cells(el, shared)
                if any(text != "" for _, text in cells.values()):
                    yield row_no, cells
    except _BROKEN as e:
        raise UnreadableWorkbook(str(e)) from e


def _elements(z: zipfile.ZipFile, name: str, tag: str) -> Iterator[ET.Element]:
    """The elements with this tag in a part of the file; each is dropped, with all before it, once the next is wanted."""
    with z.open(name) as part:
        open_elements = []
        for event, el in ET.iterparse(part, events=("start", "end")):
            if event == "start":
                open_elements.append(el)
                continue
            open_elements.pop()
            if el.tag == NS + tag:
                yield el
                if open_elements:
                    open_elements[-1].clear()


def _cells(row: ET.Element, shared: list[str]) -> dict[int, tuple[bool, str]]:
    cells = {}
    next_col = 0
    for c in row.iter(NS + "c"):
        ref = c.get("r")
        m = _CELL_REF.match(ref) if ref else None
        col = _col_index(m.group(1)) if m else next_col
        next_col = col + 1
        t = c.get("t")
        v = c.find(NS + "v")
        if t == "inlineStr":
            is_el = c.find(NS + "is")
            val = (False, _text_of(is_el) if is_el is not None else "")
        elif t == "s":
            if v is None or v.text is None:
                continue
            val = (False, shared[int(v.text)])
        elif t in ("str", "e"):
            val = (False, _unescape(v.text or "") if v is not None else "")
        elif t == "b":
            val = (False, "TRUE" if v is not None and v.text == "1" else "FALSE")
        else:
            if v is None or v.text is None:
                continue
            val = (True, v.text.strip())
        cells[col] = val
    return cells


def cell_text(cell) -> str:
    """Text of a cell as read: numbers as integer digits when whole, '' when absent."""
    if cell is None:
        return ""
    is_num, text = cell
    return _number_text(text) if is_num else text


# ---- writing -------------------------------------------------------------------------

_XML_BAD = re.compile("[\x00-\x08\x0b\x0c\x0d\x0e-\x1f\ufffe\uffff]|[\ud800-\udfff]")
_LITERAL_ESCAPE = re.compile(r"_(x[0-9A-Fa-f]{4}_)")


def escape_text(s: str) -> str:
    """Text as a cell value: XML specials escaped, characters XML cannot hold as ``_xHHHH_``.

    A literal ``_xHHHH_`` in the data gets its underscore escaped so it reads back unchanged.
    Carriage returns are escaped too, since XML readers turn them into line feeds.
    """
    s = _LITERAL_ESCAPE.sub(r"_x005F_\1", s)
    s = _XML_BAD.sub(lambda m: "_x%04X_" % ord(m.group(0)), s)
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        s = chr(65 + rem) + s
    return s


_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>'
)


def build_workbook(header: list[str], rows: Iterable[Sequence], numeric: set[int]) -> bytes:
    """One-sheet workbook: ``header`` in row 1, then ``rows`` (lists of values), packed as they come.

    Columns in ``numeric`` are written as numbers; everything else as inline
    strings, so values such as ``=1+1`` or ``00123`` stay text.  None and '' are
    left as skipped cells.
    """
    letters = [_col_letters(i) for i in range(len(header))]

    def row_xml(n: int, values: Sequence, numeric_cols: set[int]) -> str:
        out = [f'<row r="{n}">']
        for i, v in enumerate(values):
            if v is None or v == "":
                continue
            ref = f"{letters[i]}{n}"
            if i in numeric_cols:
                out.append(f'<c r="{ref}"><v>{int(v)}</v></c>')
            else:
                out.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape_text(str(v))}</t></is></c>')
        out.append("</row>")
        return "".join(out)

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", _WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        with z.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as part, io.TextIOWrapper(part, "utf-8") as sheet:
            sheet.write('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n')
            sheet.write('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
            sheet.write(row_xml(1, header, set()))
            for n, row in enumerate(rows, start=2):
                sheet.write(row_xml(n, row, numeric))
            sheet.write("</sheetData></worksheet>")
    return buf.getvalue()
