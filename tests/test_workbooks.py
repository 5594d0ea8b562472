"""Workbook decoding, typing, naming and shaping on hand-built workbooks."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sheetlake.functions.xlsx import WorkbookError, is_date_format, read_first_sheet, write_sheet
from sheetlake.operators import sheets
from sheetlake.sources import workbooks as wb

from .workbook_fixtures import MESSY_ROWS, MESSY_SHARED, workbook

FILE_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"


def files_frame(spark, items):
    rows = [(p, datetime(2026, 7, 1), len(c), bytearray(c)) for p, c in items]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def test_decoder_kinds():
    cells = {(r, c): rest for r, c, *rest in read_first_sheet(workbook(MESSY_ROWS, MESSY_SHARED))}
    assert cells[(1, 1)][:2] == ["text", " Order ID "]
    assert cells[(2, 2)][0] == "number" and cells[(2, 2)][2] == 9.5
    assert cells[(4, 2)][:2] == ["error", "#N/A"]
    assert cells[(2, 4)] == ["date", None, None, None, datetime(2024, 1, 2)]
    assert cells[(4, 4)][4] == datetime(2024, 1, 2, 12, 0)
    assert cells[(2, 6)][0] == "boolean" and cells[(2, 6)][3] is True
    assert (3, 1) not in cells and (1, 6) not in cells


def test_decoder_rich_text_1904_and_first_sheet_by_relationship():
    rows = ('<row r="1"><c r="A1" t="s"><v>1</v></c><c r="B1" s="1"><v>0</v></c>'
            '<c r="C1" s="3"><v>2.5</v></c><c t="str"><v>formula text</v></c></row>')
    cells = list(read_first_sheet(workbook(rows, ["x"], date1904=True, extra_sheet_first=True)))
    assert cells[0][2:4] == ("text", "rich text")
    assert cells[1][6] == datetime(1904, 1, 1)
    assert cells[2][2] == "number"  # a quoted 'd' in the format is not a date part
    assert cells[3][:4] == (1, 4, "text", "formula text")


def test_date_format_codes():
    assert is_date_format("yyyy-mm-dd") and is_date_format("[h]:mm") and is_date_format("dd/mm/yyyy hh:mm")
    assert not is_date_format("0.00") and not is_date_format('0.00"d"') and not is_date_format("General")
    assert not is_date_format("[Red]0.00")


@pytest.mark.parametrize("content,reason", [(b"", "not_a_zip"), (b"PK\x03\x04broken", "not_a_zip"),
                                            (b"\xd0\xcf\x11\xe0legacy", "not_a_zip")])
def test_unreadable_files(content, reason):
    with pytest.raises(WorkbookError) as err:
        list(read_first_sheet(content))
    assert err.value.reason == reason


def test_write_then_read_round_trip():
    import io

    buf = io.BytesIO()
    rows = [(1, "a, \"quoted\"", 2.5, True, datetime(2026, 3, 1, 8, 30)), (None, "  spaced  ", None, False, None)]
    assert write_sheet(buf, ["id", "text", "x", "flag", "when"], rows) == 2
    cells = {(r, c): (k, t, n, f, s) for r, c, k, t, n, f, s in read_first_sheet(buf.getvalue())}
    assert cells[(1, 2)][1] == "text"
    assert cells[(2, 2)][1] == 'a, "quoted"' and cells[(3, 2)][1] == "  spaced  "
    assert cells[(2, 3)][2] == 2.5 and cells[(2, 4)][3] is True and cells[(3, 4)][3] is False
    assert cells[(2, 5)][0] == "date" and abs((cells[(2, 5)][4] - datetime(2026, 3, 1, 8, 30)).total_seconds()) < 1e-3
    assert (3, 1) not in cells


def test_types_names_and_shape(spark):
    files = files_frame(spark, [("file:/in/messy.xlsx", workbook(MESSY_ROWS, MESSY_SHARED)),
                                ("file:/in/bad.xlsx", b"not a zip")])
    decoded = wb.decode(files).cache()
    status = {r.path: r.error for r in wb.status_of(decoded).collect()}
    assert status["file:/in/messy.xlsx"] is None and status["file:/in/bad.xlsx"].startswith("not_a_zip")
    cells = wb.cells_of(decoded)
    named = sheets.column_names(sheets.column_types(cells))
    got = [(r.col, r.column_name, r.data_type) for r in named.orderBy("col").collect()]
    assert got == [(1, "Order_ID", "bigint"), (2, "Price____", "double"), (3, "Größe", "string"),
                   (4, "Ship_Date", "timestamp_ntz"), (5, "Notes", None), (6, "Unnamed__5", "boolean"),
                   (7, "price_____1", "bigint"), (8, "PRICE_____2", None), (9, "Mixed", "string")]
    readable = wb.status_of(decoded).filter(F.col("error").isNull())
    shape = sheets.shapes(readable, cells, named).first()
    assert (shape.row_count, shape.column_count) == (3, 7)
    assert shape.columns == ["Order_ID", "Price____", "Größe", "Ship_Date", "Unnamed__5", "price_____1", "Mixed"]
    assert shape.types == ["bigint", "double", "string", "timestamp_ntz", "boolean", "bigint", "string"]


def test_stored_table_is_filled_by_type(spark, tmp_path):
    files = files_frame(spark, [("file:/in/messy.xlsx", workbook(MESSY_ROWS, MESSY_SHARED))])
    cells = wb.cells_of(wb.decode(files))
    named = sheets.column_names(sheets.column_types(cells))
    target = spark.createDataFrame([("file:/in/messy.xlsx", str(tmp_path / "t" / "v1"))], "path string, parquet_path string")
    typed = sheets.typed_cells(cells, named, target)

    def store(run_id, chunk_rows):
        parts = str(tmp_path / f"parts-{run_id}")
        sheets.write_tables(typed, run_id, chunk_rows).write.parquet(parts)
        return sheets.mark_complete(spark.read.parquet(parts)).first()

    # Two rows per part: the three kept rows span parts, one of which lacks some columns.
    written = store("r1", 2)
    assert (written.row_count, written.column_count) == (3, 7)
    assert written.parquet_path == str(tmp_path / "t" / "v1-r1")
    table = spark.read.parquet(written.parquet_path)
    rows = {r._sheet_row: r for r in table.collect()}
    assert sorted(rows) == [2, 4, 5]
    assert rows[4].Price____ == 0.0 and rows[4]["Größe"] == "Unknown" and rows[4].Unnamed__5 is False
    assert rows[4].Mixed == "7" and rows[2].Mixed == "n/a" and rows[5].Mixed == "Unknown"
    assert rows[5].Ship_Date is None and rows[5].Unnamed__5 is None and rows[5].price_____1 == 0
    assert rows[5]["Größe"] == "  padded  "
    assert os.path.exists(os.path.join(written.parquet_path, "_SUCCESS"))
    assert len([f for f in os.listdir(written.parquet_path) if f.endswith(".parquet")]) == 2
    # Writing the same version again reuses the complete attempt.
    again = store("r2", 50_000)
    assert again.parquet_path == written.parquet_path and not os.path.exists(str(tmp_path / "t" / "v1-r2"))


def test_file_failing_part_way_leaves_no_cells(spark):
    # A made-up workbook whose sheet breaks off after its first cells.
    broken = workbook('<row r="1"><c r="A1"><v>1</v></c><c r="B1"><v>2</v></c></row><row r="2"><c r="A2"><v>')
    files = files_frame(spark, [("file:/in/cut.xlsx", broken), ("file:/in/ok.xlsx", workbook(MESSY_ROWS, MESSY_SHARED))])
    decoded = wb.decode(files).cache()
    status = {r.path: r.error for r in wb.status_of(decoded).collect()}
    assert status["file:/in/cut.xlsx"].startswith("bad_xml") and status["file:/in/ok.xlsx"] is None
    paths = {r.path for r in wb.cells_of(decoded).select("path").distinct().collect()}
    assert paths == {"file:/in/ok.xlsx"}


def test_clashing_headers_load_and_read_back(spark, tmp_path):
    headers = ["a", "A", "a_1", "_sheet_row", "a"]
    texts = [*headers, *"vwxyz"]
    row = lambda n, first: f'<row r="{n}">' + "".join(
        f'<c r="{"ABCDE"[i]}{n}" t="s"><v>{first + i}</v></c>' for i in range(5)) + "</row>"
    files = files_frame(spark, [("file:/in/clash.xlsx", workbook(row(1, 0) + row(2, 5), texts))])
    cells = wb.cells_of(wb.decode(files))
    named = sheets.column_names(sheets.column_types(cells))
    assert [r.column_name for r in named.orderBy("col").collect()] == ["a", "A_2", "a_1", "_sheet_row", "a_3"]
    target = spark.createDataFrame([("file:/in/clash.xlsx", str(tmp_path / "t" / "v1"))], "path string, parquet_path string")
    parts = str(tmp_path / "parts")
    sheets.write_tables(sheets.typed_cells(cells, named, target), "r1").write.parquet(parts)
    stored = spark.read.parquet(sheets.mark_complete(spark.read.parquet(parts)).first().parquet_path)
    assert stored.first().asDict() == {"_sheet_row_": 2, "a": "v", "A_2": "w", "a_1": "x", "_sheet_row": "y", "a_3": "z"}


def test_awkward_text_survives_a_workbook():
    import io

    from sheetlake.functions.xlsx import read_first_sheet, write_sheet

    texts = ["a\r\nb\tc", "bell\x07", "_x000D_ as written", "_xZZ", " padded ", "<&>\"'", "\x00"]
    out = io.BytesIO()
    write_sheet(out, ["t"], [[t] for t in texts])
    cells = [c for c in read_first_sheet(out.getvalue()) if c[0] > 1]
    assert [c[3] for c in cells] == texts
