"""Cell values of one xlsx workbook, read with the standard library.

A workbook is a zip of XML parts.  Only what a report needs is read: the
sheet names, and per sheet the cells of each row with their stored text and
whether the cell is a number.  Shared and inline strings are resolved;
styles, formulas and formatting are ignored.  The functions here work on one
file's bytes and run inside Spark tasks, one file per call.
"""

from __future__ import annotations

import io
import math
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import IO
from xml.etree import ElementTree as ET

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Excel stores dates as days since 1899-12-30 (the day before its day 1 leap quirk).
EXCEL_EPOCH = datetime(1899, 12, 30)
DATE_TEXT = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?")


class UnreadableWorkbook(ValueError):
    """The bytes are not an xlsx workbook."""


@dataclass(frozen=True)
class Cell:
    text: str
    is_number: bool


Sheet = dict[int, dict[int, Cell]]  # row number -> column index (0-based) -> cell


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


#: Characters that XML does not allow are written as ``_x`` and four digits; text that looks so has its ``_`` written so.
ENCODED = re.compile(r"_x([0-9A-Fa-f]{4})_")
TO_ENCODE = re.compile("[\x00-\x08\x0b-\x1f\ud800-\udfff\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")


def _decoded(text: str) -> str:
    return ENCODED.sub(lambda m: chr(int(m[1], 16)), text)


def _text_of(el: ET.Element) -> str:
    """Concatenated text of every ``t`` element below ``el`` (plain or rich text)."""
    return _decoded("".join(t.text or "" for t in el.iter(f"{MAIN}t")))


def _sheet_paths(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = {}
    if "xl/_rels/workbook.xml.rels" in z.namelist():
        for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{PKG}Relationship"):
            target = r.get("Target", "")
            target = target.lstrip("/") if target.startswith("/") else "xl/" + target
            rels[r.get("Id")] = target
    out = []
    sheets = wb.find(f"{MAIN}sheets")
    for i, s in enumerate(sheets if sheets is not None else []):
        rid = s.get(f"{REL}id")
        out.append((_decoded(s.get("name", "")), rels.get(rid, f"xl/worksheets/sheet{i + 1}.xml")))
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{MAIN}si")]


def sheet_rows(part: IO[bytes], strings: list[str]) -> Iterator[tuple[int, dict[int, Cell]]]:
    """(row number, cells) of every row with a non-empty cell, in file order.

    Rows are parsed one after another and forgotten, so a sheet of any length takes the memory of one row.
    """
    next_row, sheet = 1, None
    for event, el in ET.iterparse(part, ("start", "end")):
        if event == "start":
            sheet = el if el.tag == f"{MAIN}sheetData" else sheet
            continue
        if el.tag != f"{MAIN}row" or sheet is None:
            continue
        r = int(el.get("r") or next_row)
        next_row = r + 1
        if cells := _row_cells(el, strings):
            yield r, cells
        sheet.clear()


def _row_cells(row: ET.Element, strings: list[str]) -> dict[int, Cell]:
    cells: dict[int, Cell] = {}
    next_col = 0
    for c in row.iter(f"{MAIN}c"):
        ref = c.get("r")
        col = _column_index(ref) if ref else next_col
        next_col = col + 1
        kind = c.get("t", "n")
        v = c.find(f"{MAIN}v")
        if kind == "inlineStr":
            is_el = c.find(f"{MAIN}is")
            text = _text_of(is_el) if is_el is not None else None
            number = False
        elif v is None or v.text is None:
            text, number = None, False
        elif kind == "s":
            text, number = strings[int(v.text)], False
        elif kind == "n":
            text, number = v.text, True
        else:  # str, b, e, d: stored as text
            text, number = v.text, False
        if text is not None and text != "":
            cells[col] = Cell(text, number)
    return cells


def stream_sheet(content: bytes | IO[bytes], wanted: str) -> Iterator[tuple[int, dict[int, Cell]]]:
    """The rows of one sheet, as :func:`sheet_rows` has them; no other sheet is parsed."""
    try:
        with zipfile.ZipFile(io.BytesIO(content) if isinstance(content, bytes) else content) as z:
            paths = dict(reversed(_sheet_paths(z)))
            if wanted not in paths:
                raise UnreadableWorkbook(f"there is no sheet {wanted!r}, only {[*paths][::-1]}")
            with z.open(paths[wanted]) as part:
                yield from sheet_rows(part, _shared_strings(z))
    except UnreadableWorkbook:
        raise
    except Exception as e:  # as in read_workbook
        raise UnreadableWorkbook(f"{type(e).__name__}: {e}") from e


def read_workbook(content: bytes, wanted: set[str] | None = None) -> tuple[list[str], dict[str, Sheet]]:
    """Sheet names in workbook order, and the cells of the ``wanted`` sheets (all when None)."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        paths = _sheet_paths(z)
        strings = _shared_strings(z)
        sheets = {}
        for name, path in paths:
            if (wanted is None or name in wanted) and name not in sheets:
                with z.open(path) as part:
                    sheets[name] = dict(sheet_rows(part, strings))
        return [n for n, _ in paths], sheets
    except Exception as e:  # a damaged or encrypted file can fail anywhere in zlib, zipfile or the XML parser
        raise UnreadableWorkbook(f"{type(e).__name__}: {e}") from e


def parse_date_cell(cell: Cell | None) -> datetime | None:
    """Timestamp of a date cell: a serial number, or ``yyyy-MM-dd[ HH:mm:ss]`` text naming a real time."""
    if cell is None:
        return None
    if cell.is_number:
        try:
            seconds = math.floor(float(cell.text) * 86400.0 + 0.5)
            return EXCEL_EPOCH + timedelta(seconds=seconds)
        except (ValueError, OverflowError):
            return None
    m = DATE_TEXT.fullmatch(cell.text.strip())
    if not m:
        return None
    y, mo, d, hh, mi, ss = (int(g) if g is not None else 0 for g in m.groups())
    try:
        return datetime(y, mo, d, hh, mi, ss)
    except ValueError:
        return None


# -- writing --------------------------------------------------------------------------
_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    "{sheets}</Types>"
)
_SHEET_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
    'officeDocument" Target="xl/workbook.xml"/></Relationships>'
)
EXCEL_MAX_ROWS = 1_048_576


def _esc(s: str) -> str:
    return TO_ENCODE.sub(lambda m: f"_x{ord(m[0]):04X}_", s).replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")


def _col_ref(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell_xml(ref: str, v) -> str:
    if v is None:
        return ""
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if f != f:
            return ""
        if f in (float("inf"), float("-inf")):
            return f'<c r="{ref}" t="inlineStr"><is><t>{"inf" if f > 0 else "-inf"}</t></is></c>'
        return f'<c r="{ref}"><v>{v!r}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_esc(str(v))}</t></is></c>'


def write_workbook(sheets: list[tuple[str, list[str], list[tuple]]]) -> bytes:
    """An xlsx with one sheet per ``(name, header, rows)``, values as inline cells."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        overrides, entries, rels = [], [], []
        for i, (name, header, rows) in enumerate(sheets, start=1):
            if len(rows) + 1 > EXCEL_MAX_ROWS:
                raise ValueError(f"Sheet {name!r} has {len(rows)} rows, more than a worksheet holds.")
            parts = []
            for r, values in enumerate([tuple(header), *rows], start=1):
                cells = "".join(_cell_xml(f"{_col_ref(c)}{r}", v) for c, v in enumerate(values))
                parts.append(f'<row r="{r}">{cells}</row>')
            z.writestr(
                f"xl/worksheets/sheet{i}.xml",
                '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                f'<worksheet xmlns="{MAIN[1:-1]}"><sheetData>{"".join(parts)}</sheetData></worksheet>',
            )
            overrides.append(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{_SHEET_TYPE}"/>')
            entries.append(f'<sheet name="{_esc(name)}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(
                f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                f'relationships/worksheet" Target="worksheets/sheet{i}.xml"/>'
            )
        z.writestr("[Content_Types].xml", _CONTENT_TYPES.format(sheets="".join(overrides)))
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr(
            "xl/workbook.xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{MAIN[1:-1]}" xmlns:r="{REL[1:-1]}"><sheets>{"".join(entries)}</sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{PKG[1:-1]}">{"".join(rels)}</Relationships>',
        )
    return buf.getvalue()
