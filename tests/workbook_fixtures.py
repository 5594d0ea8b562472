"""Small workbooks built by hand for the tests (all values are made up)."""

from __future__ import annotations

import io
import zipfile

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(sheet_rows: str, shared: list[str] | None = None, styles: str | None = None,
             date1904: bool = False, extra_sheet_first: bool = False) -> bytes:
    """A workbook whose first sheet holds ``sheet_rows`` (raw <row> XML).

    With ``extra_sheet_first`` the file lists a sheet part named sheet2.xml first,
    so the decoder must follow the relationships rather than the part names.
    """
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        first, second = ("rId2", "rId1") if extra_sheet_first else ("rId1", "rId2")
        z.writestr("xl/workbook.xml", f'<workbook {NS} {REL_NS}>{pr}<sheets>'
                   f'<sheet name="Data" sheetId="1" r:id="{first}"/><sheet name="Other" sheetId="2" r:id="{second}"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Type="worksheet" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        data = f'<worksheet {NS}><sheetData>{sheet_rows}</sheetData></worksheet>'
        other = f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>other</t></is></c></row></sheetData></worksheet>'
        if extra_sheet_first:
            z.writestr("xl/worksheets/sheet2.xml", data)
            z.writestr("xl/worksheets/sheet1.xml", other)
        else:
            z.writestr("xl/worksheets/sheet1.xml", data)
            z.writestr("xl/worksheets/sheet2.xml", other)
        if shared is not None:
            items = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst {NS}>{items}<si><r><t>rich </t></r><r><t>text</t></r></si></sst>')
        z.writestr("xl/styles.xml", styles or (
            f'<styleSheet {NS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>'
            '<numFmt numFmtId="165" formatCode="0.00&quot;d&quot;"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'))
    return buf.getvalue()


# A messy sheet: padded and symbol headers, a header-less column, a fully empty
# row, an error cell, booleans, dates, a number column with gaps, a mixed column
# and a column with a header but no values.
MESSY_ROWS = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
    '<c r="D1" t="inlineStr"><is><t>Ship-Date</t></is></c><c r="E1" t="s"><v>3</v></c>'
    '<c r="G1" t="s"><v>4</v></c><c r="H1" t="s"><v>5</v></c><c r="I1" t="s"><v>6</v></c></row>'
    '<row r="2"><c r="A2"><v>1</v></c><c r="B2"><v>9.5</v></c><c r="C2" t="s"><v>7</v></c>'
    '<c r="D2" s="1"><v>45293</v></c><c r="F2" t="b"><v>1</v></c><c r="G2"><v>3</v></c><c r="I2" t="s"><v>8</v></c></row>'
    '<row r="3"></row>'
    '<row r="4"><c r="A4"><v>2</v></c><c r="B4" t="e"><v>#N/A</v></c><c r="D4" s="2"><v>45293.5</v></c>'
    '<c r="F4" t="b"><v>0</v></c><c r="I4"><v>7</v></c></row>'
    '<row r="5"><c r="A5"><v>3</v></c><c r="B5"><v>2</v></c><c r="C5" t="s"><v>9</v></c></row>'
)
MESSY_SHARED = [" Order ID ", "Price (€)", "Größe", "Notes", "price (£)", "PRICE (€)", "Mixed", "M", "n/a", "  padded  "]
