"""Reports and tables over many workbooks, and folders of real files, on hand-made sheets."""

import os
import re
import time

import pytest
from pyspark.sql import functions as F

from sheetlake.operators import ingest, sheets, workbook_tables
from sheetlake.session import work_folder
from sheetlake.sources import workbooks as wb
from sheetlake.sources.files import list_files, with_content
from sheetlake.streaming.ingest import load_folder
from sheetlake.streaming.watch import watch_folder

from .test_workbooks import files_frame
from .workbook_fixtures import workbook


def sheet(rows):
    """Rows of cells as sheet XML; None leaves a cell out, '#' is an error cell."""
    def cell(place, value):
        if value is None:
            return ""
        if value == "#":
            return f'<c r="{place}" t="e"><v>#N/A</v></c>'
        if isinstance(value, str):
            return f'<c r="{place}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
        return f'<c r="{place}"><v>{value}</v></c>'

    return workbook("".join(f'<row r="{i}">{"".join(cell("ABCDEFGH"[j] + str(i), v) for j, v in enumerate(row))}</row>'
                            for i, row in enumerate(rows, 1)))


FILES = {
    "f:/a/one.xlsx": sheet([["Region", "Sales", "Note"], ["East", 10, None], [" east", "12", "x"], [None, 5, None],
                            [None, None, "only a note"], ["#", "#", "#"], ["East", 1.5, None]]),
    "f:/b/two.xlsx": sheet([["id", " SALES ", "region"], [1, 7, "East"], [2, None, "Unknown"], [None, None, None], [4, 3, 44]]),
    "f:/b/three.xlsx": sheet([["Region", "Amount"], ["East", 1000]]),
    "f:/c/four.xlsx": sheet([["Region", "Sales", "Note"], ["West", 2.5, 8]]),
    "f:/c/gaps.xlsx": sheet([["", None, "C"], [None, None, None], ["#", None, None], [1, None, "t"], [None, None, None], ["#"]]),
    "f:/c/header.xlsx": sheet([["Region", "Sales"]]),
    "f:/c/---.xlsx": sheet([["Region", "Amount"], ["x", 2]]),
    "f:/c/broken.xlsx": b"PK not a workbook",
}


@pytest.fixture(scope="module")
def staged_cells(spark):
    path = work_folder(spark, "cells")
    wb.decode(files_frame(spark, FILES.items())).write.parquet(path)
    decoded = spark.read.parquet(path)
    cells = wb.cells_of(decoded)
    return decoded, cells, sheets.column_names(sheets.column_types(cells))


def test_totals_find_columns_by_name(staged_cells):
    _, cells, named = staged_cells
    got = workbook_tables.totals_by_text(cells, named, "Region", "Sales", missing="Unknown").collect()
    assert {tuple(r) for r in got} == {("East", 18.5, 3, 2), (" east", 0.0, 1, 1), ("Unknown", 8.0, 4, 2), ("West", 2.5, 1, 1)}


def test_sheets_are_stored_as_entered(spark, staged_cells, monkeypatch):
    monkeypatch.setattr(sheets.write_tables, "__defaults__", (2, None, False))
    _, cells, named = staged_cells
    listing = spark.createDataFrame([(p, p.rsplit("/", 1)[1]) for p in FILES], "path string, file_name string")
    names = ingest.table_names(listing, spark.createDataFrame([], ingest.LEDGER_SCHEMA))
    tables, columns = workbook_tables.store_as_entered(cells, named, names, work_folder(spark, "as-entered"))
    stored = {r["path"]: r["parquet_path"] for r in tables.collect()}
    assert set(stored) == {p for p in FILES if p.rsplit("/", 1)[1] not in ("header.xlsx", "---.xlsx", "broken.xlsx")}
    gaps = spark.read.parquet(stored["f:/c/gaps.xlsx"]).orderBy("_sheet_row").collect()
    assert [tuple(r) for r in gaps] == [(2, None, None, None), (3, None, None, None), (4, 1, None, "t"), (5, None, None, None),
                                        (6, None, None, None)]
    found = {r["col"]: tuple(r)[2:] for r in columns.filter("path like '%gaps%'").collect()}
    assert found == {1: ("", "bigint", 5, 4), 2: (None, None, 5, 5), 3: ("C", "string", 5, 4)}


def test_workbooks_with_the_same_columns_become_one_table(spark, staged_cells):
    decoded, cells, named = staged_cells
    readable = wb.status_of(decoded).filter("error is null")
    shapes = sheets.shapes(readable, cells, named)
    got = {tuple(r["columns"]): r for r in workbook_tables.combine_by_columns(
        shapes, cells, named, work_folder(spark, "combined")).collect()}
    shared = got[("Region", "Sales", "Note")]
    assert (shared["types"], shared["workbooks"], shared["row_count"]) == (["string", "string", "string"], 2, 6)
    assert got[("Region", "Amount")]["types"] == ["string", "bigint"] and got[("Region", "Amount")]["workbooks"] == 2
    assert sum(r["row_count"] for r in got.values()) == shapes.agg(F.sum("row_count")).first()[0]
    rows = spark.read.parquet(shared["parquet_path"]).orderBy("_source_path", "_sheet_row").collect()
    assert [(r["_source_path"], r["_sheet_row"], r["Region"], r["Sales"], r["Note"]) for r in rows][-2:] == [
        ("f:/a/one.xlsx", 7, "East", "1.5", "Unknown"), ("f:/c/four.xlsx", 2, "West", "2.5", "8")]


def test_cells_are_never_broadcast_to_their_columns(staged_cells):
    _, cells, named = staged_cells
    targets = named.select("path", F.lit("f:/lake/t/v1").alias("parquet_path")).distinct()
    plan = sheets.typed_cells(cells, named, targets)._jdf.queryExecution().executedPlan().toString()
    joins = re.findall(r"(\w+Join) \[path#\d+, sheet_col#\d+\].*(Build\w+)", plan)
    assert joins and set(joins) == {("ShuffledHashJoin", "BuildRight")}


def save(folder, files):
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "wb") as file:
            file.write(content)


def test_folders_list_empty_and_underscored_files(spark, tmp_path):
    good = sheet([["a"], [1]])
    save(tmp_path / "in", {"x/empty.xlsx": b"", "_own/_plan.xlsx": good, "deep/er/and/deeper/still/data.xlsx": good,
                           "top.xlsx": good, "x/~$top.xlsx": b"lock", ".hidden.txt": b"abc"})
    listed = with_content(list_files(spark, str(tmp_path / "in")), limit=100)
    got = {r["path"].split("/in/")[1]: (r["length"], r["content"]) for r in listed.collect()}
    assert len(got) == 6 and got["x/empty.xlsx"] == (0, b"") and got[".hidden.txt"] == (3, b"abc")
    # Files over the limit are listed without their content.
    assert got["top.xlsx"] == (len(good), None)
    lake = str(tmp_path / "lake")
    first = {r["file_name"]: r["outcome"] for r in load_folder(spark, str(tmp_path / "in"), lake).details.collect()}
    assert first == {"empty.xlsx": "error", "_plan.xlsx": "processed", "data.xlsx": "processed", "top.xlsx": "processed"}
    second = load_folder(spark, str(tmp_path / "in"), lake).details.filter("outcome = 'processed'")
    assert second.count() == 0


def test_listed_files_are_decoded_from_their_paths(spark, tmp_path):
    # The unreadable file is made up for this test.
    save(tmp_path / "in", {"a/one.xlsx": sheet([["a"], [1]]), "b/bad.xlsx": b"no workbook", "gone.xlsx": b""})
    listed = list_files(spark, str(tmp_path / "in")).localCheckpoint()
    (tmp_path / "in" / "gone.xlsx").unlink()
    # The listing carries no bytes, so none are held for files that wait their turn.
    decoded = wb.decode(listed)
    assert sorted(map(str, decoded.collect())) == sorted(
        map(str, wb.decode(with_content(listed, limit=10_000)).collect()))
    assert {r["path"].rsplit("/", 1)[1]: r["error"] is None for r in wb.status_of(decoded).collect()} == {
        "one.xlsx": True, "bad.xlsx": False}


def test_watch_loads_saved_files_once_they_are_whole(spark, tmp_path):
    folder, lake = tmp_path / "in", str(tmp_path / "lake")
    good, newer = sheet([["a"], [1]]), sheet([["a"], [1], [2], [3]])
    save(folder, {"a/one.xlsx": good, "b/two.xlsx": good[:len(good) // 2]})
    loaded = []

    def until(steps):
        def go_on(run, waiting):
            if run is not None:
                loaded.append(sorted(r["file_name"] for r in run.details.filter("outcome = 'processed'").collect()))
            if waiting:
                return True
            if steps:
                save(folder, steps.pop(0))
                return True
            return False
        return go_on

    started = time.time()
    ledger = watch_folder(spark, str(folder), lake, until([{"b/two.xlsx": good}]), quiet_seconds=1.0, poll_seconds=0.2)
    assert time.time() - started > 2 and loaded == [["one.xlsx"], ["two.xlsx"]]
    assert {r["file_name"]: r["status"] for r in ledger.collect()} == {"one.xlsx": "success", "two.xlsx": "success"}
    # A later watch loads only what has been saved again since.
    loaded.clear()
    ledger = watch_folder(spark, str(folder), lake, until([{"a/one.xlsx": newer}]), quiet_seconds=1.0, poll_seconds=0.2)
    assert loaded == [["one.xlsx"]]
    assert {r["file_name"]: r["row_count"] for r in ledger.collect()} == {"one.xlsx": 3, "two.xlsx": 1}
