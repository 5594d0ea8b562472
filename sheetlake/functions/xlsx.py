"""Reading and writing spreadsheet workbooks (.xlsx/.xlsm) inside Spark tasks.

A workbook is a zip package of XML parts.  ``read_first_sheet`` finds the first
sheet through the workbook relationships and yields its cells one by one;
``write_sheet`` streams rows into a one-sheet workbook.  Both use only the
standard library, so any executor can run them, and both keep memory bounded:
the sheet XML is parsed incrementally and the unpacked size is capped.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from datetime import date, datetime, timedelta
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

# Largest total unpacked size read from one workbook.
MAX_UNPACKED_BYTES = 1 << 30

# Number format ids that the file format reserves for dates and times.
BUILTIN_DATE_FORMATS = frozenset(list(range(14, 23)) + list(range(27, 37)) + list(range(45, 48))
                                 + list(range(50, 59)) + list(range(71, 82)))

# Day zero of the two date systems a workbook may use.
EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)

_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_CELL_REF = re.compile(r"^([A-Za-z]+)(\d+)$")


class WorkbookError(Exception):
    """A file that cannot be read as a workbook; ``reason`` is a short class name."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def column_number(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def column_letters(n: int) -> str:
    out = ""
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def is_date_format(code: str) -> bool:
    """True when a number format code shows a date or time."""
    cleaned = re.sub(r'"[^"]*"', "", code)
    cleaned = re.sub(r"\\.", "", cleaned)
    cleaned = re.sub(r"[_*].", "", cleaned)
    elapsed = re.search(r"\[(h+|m+|s+)\]", cleaned, re.I)
    cleaned = re.sub(r"\[[^\]]*\]", "", cleaned)
    if cleaned.lower() in ("general", ""):
        return bool(elapsed)
    return bool(elapsed or re.search(r"[dmyhs]", cleaned, re.I))


# Workbooks write characters that XML can't hold, or would change, as _xHHHH_ with their code.
# Text that looks like such an escape has its first underscore escaped.
_ESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")
_TO_ESCAPE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")


def _escaped(text: str) -> str:
    return _TO_ESCAPE.sub(lambda m: f"_x{ord(m[0]):04X}_", text)


def _unescaped(text: str) -> str:
    return _ESCAPE.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _text_of(element) -> str:
    """Text of a string item: its <t>, or the <t> of each rich-text run; phonetic runs are left out."""
    parts = []
    for child in element:
        tag = _local(child.tag)
        if tag == "t":
            parts.append(child.text or "")
        elif tag == "r":
            parts.extend(t.text or "" for t in child if _local(t.tag) == "t")
    return _unescaped("".join(parts))


class _Package:
    """The parts of a workbook file; ``max_unpacked`` bounds the bytes of those that are read."""

    def __init__(self, content: bytes, max_unpacked: int):
        try:
            self.zip = zipfile.ZipFile(io.BytesIO(content))
        except (zipfile.BadZipFile, ValueError, OSError) as exc:
            raise WorkbookError("not_a_zip", str(exc)) from None
        self.left = max_unpacked
        self.names = {n.lower(): n for n in self.zip.namelist()}

    def _take(self, real: str) -> None:
        self.left -= self.zip.getinfo(real).file_size
        if self.left < 0:
            raise WorkbookError("unpacked_too_large", f"{-self.left} bytes above the limit")

    def read(self, name: str) -> bytes | None:
        real = self.names.get(name.lstrip("/").lower())
        if real is None:
            return None
        self._take(real)
        try:
            return self.zip.read(real)
        except (zipfile.BadZipFile, OSError, EOFError, zipfile.LargeZipFile) as exc:
            raise WorkbookError("corrupt_part", f"{name}: {exc}") from None

    def open(self, name: str):
        real = self.names.get(name.lstrip("/").lower())
        self._take(real)
        return self.zip.open(real)


def _xml(data: bytes, part: str):
    try:
        return ET.fromstring(data)
    except ET.ParseError as exc:
        raise WorkbookError("bad_xml", f"{part}: {exc}") from None


def _first_sheet_part(pkg: _Package) -> tuple[str, bool]:
    wb_data = pkg.read("xl/workbook.xml")
    if wb_data is None:
        raise WorkbookError("no_workbook_part")
    wb = _xml(wb_data, "workbook")
    date1904 = False
    first_rid = None
    for el in wb.iter():
        tag = _local(el.tag)
        if tag == "workbookPr":
            date1904 = el.get("date1904", "").lower() in ("1", "true")
        elif tag == "sheet" and first_rid is None:
            first_rid = el.get(f"{{{_REL_NS}}}id") or el.get("id")
    if first_rid is None:
        raise WorkbookError("no_sheet")
    rels_data = pkg.read("xl/_rels/workbook.xml.rels")
    if rels_data is None:
        raise WorkbookError("no_relationships")
    for rel in _xml(rels_data, "relationships").iter():
        if _local(rel.tag) == "Relationship" and rel.get("Id") == first_rid:
            target = rel.get("Target", "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            if path.lower() not in pkg.names:
                raise WorkbookError("missing_sheet_part", path)
            return path, date1904
    raise WorkbookError("missing_sheet_relationship", first_rid)


def _shared_strings(pkg: _Package) -> list[str]:
    data = pkg.read("xl/sharedStrings.xml")
    if data is None:
        return []
    root = _xml(data, "sharedStrings")
    return [_text_of(si) for si in root if _local(si.tag) == "si"]


def _date_styles(pkg: _Package) -> list[bool]:
    data = pkg.read("xl/styles.xml")
    if data is None:
        return []
    root = _xml(data, "styles")
    custom = {}
    flags: list[bool] = []
    for el in root:
        tag = _local(el.tag)
        if tag == "numFmts":
            for fmt in el:
                try:
                    custom[int(fmt.get("numFmtId"))] = fmt.get("formatCode", "")
                except (TypeError, ValueError):
                    continue
        elif tag == "cellXfs":
            for xf in el:
                try:
                    fid = int(xf.get("numFmtId", "0"))
                except ValueError:
                    fid = 0
                flags.append(is_date_format(custom[fid]) if fid in custom else fid in BUILTIN_DATE_FORMATS)
    return flags


def to_timestamp(serial: float, date1904: bool) -> datetime | None:
    """Date serial number to a timestamp (None when out of range)."""
    try:
        return (EPOCH_1904 if date1904 else EPOCH_1900) + timedelta(days=serial)
    except (OverflowError, ValueError):
        return None


def read_first_sheet(content: bytes, max_unpacked: int = MAX_UNPACKED_BYTES):
    """Yield ``(row, col, kind, text, num, flag, stamp)`` for each cell holding a value.

    ``kind`` is 'text', 'number', 'date', 'boolean' or 'error'.  Raises
    ``WorkbookError`` when the bytes are not a readable workbook.
    """
    pkg = _Package(content, max_unpacked)
    sheet_path, date1904 = _first_sheet_part(pkg)
    strings = _shared_strings(pkg)
    date_style = _date_styles(pkg)
    row_no = 0
    try:
        stream = pkg.open(sheet_path)
        for event, el in ET.iterparse(stream, events=("start", "end")):
            tag = _local(el.tag)
            if event == "start":
                if tag == "row":
                    r = el.get("r")
                    row_no = int(r) if r and r.isdigit() else row_no + 1
                    last_col = 0
                continue
            if tag != "c":
                if tag == "row" or tag == "sheetData":
                    el.clear()
                continue
            ref = el.get("r")
            m = _CELL_REF.match(ref) if ref else None
            if m:
                col, row = column_number(m.group(1)), int(m.group(2))
            else:
                col, row = last_col + 1, row_no
            last_col = col
            t = el.get("t", "n")
            v_text, inline = None, None
            for child in el:
                ctag = _local(child.tag)
                if ctag == "v":
                    v_text = child.text
                elif ctag == "is":
                    inline = _text_of(child)
            cell = _cell(t, v_text, inline, el.get("s"), strings, date_style, date1904)
            el.clear()
            if cell is not None:
                yield (row, col) + cell
    except ET.ParseError as exc:
        raise WorkbookError("bad_xml", f"{sheet_path}: {exc}") from None
    except (zipfile.BadZipFile, OSError, EOFError) as exc:
        raise WorkbookError("corrupt_part", f"{sheet_path}: {exc}") from None


def _cell(t, v_text, inline, style, strings, date_style, date1904):
    if t == "inlineStr":
        return None if inline is None else ("text", inline, None, None, None)
    if v_text is None:
        return None
    if t == "s":
        try:
            return ("text", strings[int(v_text)], None, None, None)
        except (ValueError, IndexError):
            return ("error", "#REF!", None, None, None)
    if t == "str":
        return ("text", v_text, None, None, None)
    if t == "b":
        return ("boolean", None, None, v_text.strip() in ("1", "true"), None)
    if t == "e":
        return ("error", v_text, None, None, None)
    if t == "d":
        try:
            return ("date", None, None, None, datetime.fromisoformat(v_text.strip().rstrip("Z")))
        except ValueError:
            return ("text", v_text, None, None, None)
    try:
        num = float(v_text)
    except ValueError:
        return ("text", v_text, None, None, None)
    try:
        is_date = style is not None and date_style[int(style)]
    except (ValueError, IndexError):
        is_date = False
    if is_date and math.isfinite(num):
        stamp = to_timestamp(num, date1904)
        if stamp is not None:
            return ("date", None, None, None, stamp)
    return ("number", None, num, None, None)


# ---------------------------------------------------------------- writing

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="{name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" '
    'Target="styles.xml"/></Relationships>')
# Style 0 is general, style 1 a date (format 14), style 2 a date and time (format 22).
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="1"><fill><patternFill patternType="none"/></fill></fills>'
    '<borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="3"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="14" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '<xf numFmtId="22" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/></cellXfs>'
    '</styleSheet>')


def _cell_xml(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        if isinstance(value, float) and math.isinf(value):
            return f'<c r="{ref}" t="e"><v>#NUM!</v></c>'
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if isinstance(value, datetime):
        serial = (value - EPOCH_1900) / timedelta(days=1)
        return f'<c r="{ref}" s="2"><v>{serial!r}</v></c>'
    if isinstance(value, date):
        serial = (datetime(value.year, value.month, value.day) - EPOCH_1900).days
        return f'<c r="{ref}" s="1"><v>{serial}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(_escaped(str(value)))}</t></is></c>'


def write_sheet(out, header: list[str], rows, sheet_name: str = "Sheet1") -> int:
    """Write a one-sheet workbook with a header row to the binary file ``out``.

    ``rows`` is an iterable of value sequences; returns the number of data rows.
    """
    letters = [column_letters(i + 1) for i in range(len(header))]
    count = 0
    with zipfile.ZipFile(out, "w", compression=zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", _WORKBOOK.format(name=escape(sheet_name)))
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        z.writestr("xl/styles.xml", _STYLES)
        with z.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                        b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
            head = "".join(_cell_xml(f"{letters[i]}1", str(h)) for i, h in enumerate(header))
            sheet.write(f'<row r="1">{head}</row>'.encode("utf-8"))
            for values in rows:
                count += 1
                r = count + 1
                cells = "".join(_cell_xml(f"{letters[i]}{r}", v) for i, v in enumerate(values))
                sheet.write(f'<row r="{r}">{cells}</row>'.encode("utf-8"))
            sheet.write(b"</sheetData></worksheet>")
    return count
