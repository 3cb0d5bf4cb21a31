"""Reading sheets of ``.xlsx`` workbooks held in a table (one workbook per row).

A workbook is a zip of XML parts.  Each task decodes its workbooks with
``zipfile`` and ``xml.etree`` (no spreadsheet library is needed): the
workbook part names the sheets, the relationships part locates the chosen
sheet, and the shared-string table resolves text cells.  Rules:

* row 1 is the header; wanted columns are found by their header text;
* string cells (shared or inline) are kept exactly;
* numeric cells become doubles; date columns hold day serials counted from
  1899-12-30 and become timestamps rounded to the second;
* an absent cell is null; other sheets are ignored.

A workbook cannot be split, so parallelism comes from the number of files;
rows are produced as a flat DataFrame by ``mapInPandas``.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame

from shopstar.functions.shipping import ship_with_udfs

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
SERIAL_EPOCH = dt.datetime(1899, 12, 30)


def _col_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(el) -> str:
    """Text of a string item: its ``t`` and rich-text runs, skipping phonetic hints."""
    parts = []
    for child in el:
        tag = child.tag.rsplit("}", 1)[-1]
        if tag == "t":
            parts.append(child.text or "")
        elif tag == "r":
            parts.extend(t.text or "" for t in child.iterfind("m:t", _NS))
    return "".join(parts)


def _sheet_part(zf: zipfile.ZipFile, sheet_name: str) -> str | None:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rid = None
    for s in wb.iterfind("m:sheets/m:sheet", _NS):
        if s.get("name") == sheet_name:
            rid = s.get(f"{{{_NS['r']}}}id")
    if rid is None:
        return None
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iterfind("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    return None


def read_sheet_cells(content: bytes, sheet_name: str) -> list[tuple[int, dict[int, object]]]:
    """``[(row_no, {column_index: value})]`` of one sheet; text as str, numbers as Decimal."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        part = _sheet_part(zf, sheet_name)
        if part is None:
            return []
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iterfind("m:si", _NS)]
        sheet = ET.fromstring(zf.read(part))
    out = []
    next_row = 1
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        r = int(row.get("r")) if row.get("r") else next_row
        next_row = r + 1
        cells: dict[int, object] = {}
        next_col = 1
        for c in row.iterfind("m:c", _NS):
            idx = _col_index(c.get("r")) if c.get("r") else next_col
            next_col = idx + 1
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                cells[idx] = shared[int(v.text)]
            elif kind == "inlineStr":
                is_el = c.find("m:is", _NS)
                cells[idx] = _text(is_el) if is_el is not None else ""
            elif kind in ("str", "e") and v is not None:
                cells[idx] = v.text or ""
            elif kind == "b" and v is not None:
                cells[idx] = Decimal(v.text)
            elif v is not None and v.text is not None:
                cells[idx] = Decimal(v.text)
        out.append((r, cells))
    return out


def serial_to_timestamp(x: float | None) -> dt.datetime | None:
    if x is None:
        return None
    return SERIAL_EPOCH + dt.timedelta(seconds=round(float(x) * 86400))


def cell_text(v):
    """A cell as text; numbers in plain decimal digits, whole ones without a point."""
    if v is None or isinstance(v, str):
        return v
    return f"{v:.0f}" if v == v.to_integral_value() else f"{Decimal(repr(float(v))):f}"


def _as_number(v):
    if v is None:
        return None
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return float(v)


def sheet_rows(workbooks: DataFrame, sheet_name: str, columns: dict[str, tuple[str, str]],
               name_col: str = "file_name", content_col: str = "content", complete: bool = False) -> DataFrame:
    """Typed rows of sheet ``sheet_name`` of every workbook.

    ``columns`` maps an output column to ``(header text, kind)`` with kind
    ``"text"``, ``"number"`` or ``"serial_date"``.  Output: ``file_name``,
    ``row_no`` and the output columns.  With ``complete``, rows with an absent or
    empty cell under any of the sheet's headers are left out, whether or not
    ``columns`` names it.
    """
    kinds = {"text": "string", "number": "double", "serial_date": "timestamp_ntz"}
    schema = ", ".join([f"{name_col} string", "row_no int"] + [f"`{c}` {kinds[k]}" for c, (_, k) in columns.items()])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, content in zip(batch[name_col], batch[content_col]):
                if content is None:
                    continue
                cells = read_sheet_cells(bytes(content), sheet_name)
                first = [values for row_no, values in cells if row_no == 1]
                if not first:
                    continue
                header = {str(v): i for i, v in first[0].items() if v is not None}
                for row_no, values in cells:
                    if row_no <= 1:
                        continue
                    if complete and any(values.get(i) in (None, "") for i in header.values()):
                        continue
                    rec = {name_col: name, "row_no": row_no}
                    for col, (head, kind) in columns.items():
                        v = values.get(header[head]) if head in header else None
                        if kind == "text":
                            rec[col] = cell_text(v)
                        elif kind == "number":
                            rec[col] = _as_number(v)
                        else:
                            rec[col] = serial_to_timestamp(_as_number(v))
                    out.append(rec)
            frame = pd.DataFrame(out, columns=[name_col, "row_no", *columns])
            if not frame.empty:
                yield frame

    return workbooks.select(name_col, content_col).mapInPandas(decode, schema)


ship_with_udfs(__name__)
