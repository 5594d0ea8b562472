"""Incremental ingest: ledger queries against SQL, naming rules and run scenarios."""

import hashlib
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sheetlake.operators import ingest
from sheetlake.plans import ingest as jobs

from .conftest import assert_same_rows, rows_of_duck, rows_of_spark
from .test_workbooks import files_frame
from .workbook_fixtures import MESSY_ROWS, MESSY_SHARED, workbook

SQL_CASES = [(jobs.workbook_discover, jobs.WORKBOOK_DISCOVER_SQL), (jobs.file_fingerprint, jobs.FILE_FINGERPRINT_SQL),
             (jobs.change_detection, jobs.CHANGE_DETECTION_SQL), (jobs.ingested_tables, jobs.INGESTED_TABLES_SQL),
             (jobs.ingest_status, jobs.INGEST_STATUS_SQL), (jobs.retention_sweep, jobs.RETENTION_SWEEP_SQL),
             (jobs.duplicate_workbooks, jobs.DUPLICATE_WORKBOOKS_SQL), (jobs.orphaned_tables, jobs.ORPHANED_TABLES_SQL),
             (jobs.ingest_daily_volume, jobs.INGEST_DAILY_VOLUME_SQL)]

LEDGER_SCHEMA = ingest.LEDGER_SCHEMA


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf_dir)), rows_of_duck(duck, sql))


def _base(name):
    stem = name.rsplit(".", 1)[0] if "." in name else name
    kept = "".join(ch for ch in stem.lower().replace(" ", "_") if ch.isalnum() or ch == "_")
    if not kept:
        return None
    return kept if kept[0].isalpha() else "table_" + kept


def test_table_names_match_plain_python(spark, sf_dir):
    files = pq.read_table(f"{sf_dir}/inbox_files.parquet", columns=["path"]).to_pylist()
    ledger = pq.read_table(f"{sf_dir}/ingest_ledger.parquet").to_pylist()
    listed = [r["path"] for r in files
              if re.search(r"\.(xlsx|xlsm|xls|xlsb)$", r["path"].rsplit("/", 1)[-1], re.I)
              and not r["path"].rsplit("/", 1)[-1].startswith("~$")]
    bases = {p: _base(p.rsplit("/", 1)[-1]) for p in listed}
    want = {}
    for p, b in bases.items():
        if b is None:
            want[p] = None
            continue
        owners = sorted(r["file_path"] for r in ledger if r["status"] == "success" and r["table_name"] == b)
        owner = owners[0] if owners else min(q for q, c in bases.items() if c == b)
        want[p] = b if p == owner else f"{b}_{hashlib.md5(p.encode()).hexdigest()[:8]}"
    got = {r.path: r.table_name for r in jobs.derive_table_names(spark, sf_dir).collect()}
    assert got == want


def _good(rows=3):
    body = '<row r="1"><c r="A1" t="inlineStr"><is><t>Region</t></is></c><c r="B1" t="inlineStr"><is><t>Sales</t></is></c></row>'
    for i in range(rows):
        body += f'<row r="{i + 2}"><c r="A{i + 2}" t="inlineStr"><is><t>R{i}</t></is></c><c r="B{i + 2}"><v>{100 + i}</v></c></row>'
    return workbook(body)


def _summary(result):
    s = result.summary.first()
    return s.processed, s.errors, s.skipped


def test_runs_rerun_edit_and_repair(spark, tmp_path):
    lake = str(tmp_path / "lake")
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    sales, customers, corrupt = "file:/in/sample_sales.xlsx", "file:/in/sample_customers.xlsx", "file:/in/broken.xlsx"
    v1 = [(sales, _good(3)), (customers, _good(5)), (corrupt, b"PK\x03\x04 truncated")]
    r1 = ingest.run(spark, files_frame(spark, v1), empty, lake, datetime(2026, 7, 1))
    assert _summary(r1) == (2, 1, 0)
    r2 = ingest.run(spark, files_frame(spark, v1), r1.ledger, lake, datetime(2026, 7, 2))
    assert _summary(r2) == (0, 1, 2)
    v3 = [(sales, _good(4))] + v1[1:]
    r3 = ingest.run(spark, files_frame(spark, v3), r2.ledger, lake, datetime(2026, 7, 3))
    assert _summary(r3) == (1, 1, 1)
    v4 = v3[:2] + [(corrupt, _good(1))]
    r4 = ingest.run(spark, files_frame(spark, v4), r3.ledger, lake, datetime(2026, 7, 4))
    assert _summary(r4) == (1, 0, 2)
    ledger = {r.file_path: r for r in r4.ledger.collect()}
    assert ledger[sales].row_count == 4 and ledger[sales].processed_at == datetime(2026, 7, 3)
    assert ledger[corrupt].status == "success" and ledger[corrupt].table_name == "broken"
    table = spark.read.parquet(ledger[sales].parquet_path)
    assert table.count() == 4 and set(table.columns) == {"_sheet_row", "Region", "Sales"}


def test_failure_classes_and_clashes(spark, tmp_path):
    header_only = workbook('<row r="1"><c r="A1" t="inlineStr"><is><t>Only</t></is></c></row>')
    items = [("file:/in/a/data.xlsx", _good()), ("file:/in/b/data.xlsx", _good()), ("file:/in/old.xls", b"\xd0\xcf legacy"),
             ("file:/in/empty.xlsx", b""), ("file:/in/---.xlsx", _good()), ("file:/in/blank.xlsx", header_only),
             ("file:/in/bad.XLSX", b"garbage"), ("file:/in/~$lock.xlsx", _good()), ("file:/in/notes.csv", b"a,b"),
             ("file:/in/2026 Q2.xlsm", workbook(MESSY_ROWS, MESSY_SHARED))]
    # The existing table of a file that now fails stays in the ledger row.
    old = spark.createDataFrame([("file:/in/bad.XLSX", "bad.XLSX", "x" * 32, "bad", "file:/lake/bad", datetime(2026, 1, 1),
                                  5, 2, 10, "success")], LEDGER_SCHEMA)
    run = ingest.run(spark, files_frame(spark, items), old, str(tmp_path / "lake"), datetime(2026, 7, 2))
    reasons = {r.path: r.reason for r in run.details.collect()}
    assert reasons == {"file:/in/a/data.xlsx": None, "file:/in/b/data.xlsx": None, "file:/in/old.xls": "unsupported",
                       "file:/in/empty.xlsx": "empty_file", "file:/in/---.xlsx": "no_name",
                       "file:/in/blank.xlsx": "empty_after_cleaning", "file:/in/bad.XLSX": "unreadable",
                       "file:/in/2026 Q2.xlsm": None}
    ledger = {r.file_path: r for r in run.ledger.collect()}
    suffix = hashlib.md5(b"file:/in/b/data.xlsx").hexdigest()[:8]
    assert ledger["file:/in/a/data.xlsx"].table_name == "data"
    assert ledger["file:/in/b/data.xlsx"].table_name == f"data_{suffix}"
    assert ledger["file:/in/2026 Q2.xlsm"].table_name == "table_2026_q2"
    bad = ledger["file:/in/bad.XLSX"]
    assert bad.status.startswith("error: unreadable") and bad.file_hash == "" and bad.table_name == "bad"
    assert bad.parquet_path == "file:/lake/bad" and bad.row_count == 5
    assert ledger["file:/in/empty.xlsx"].status.startswith("error: empty_file")
    assert "file:/in/~$lock.xlsx" not in ledger and "file:/in/notes.csv" not in ledger
    assert run.summary.first().files == 8


def test_restart_after_stop_gives_the_same_ledger(spark, tmp_path):
    items = [("file:/in/x.xlsx", _good(2)), ("file:/in/y.xlsx", _good(3)), ("file:/in/z.xlsx", _good(4))]
    files = files_frame(spark, items)
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    as_of = datetime(2026, 7, 2)
    once = ingest.run(spark, files, empty, str(tmp_path / "once"), as_of).ledger.drop("parquet_path")
    lake = str(tmp_path / "stopped")
    planned = ingest.plan(spark, files, empty, lake, as_of)
    details = ingest.outcomes(planned)
    ingest.store_tables(planned, details.filter(F.col("path") != "file:/in/z.xlsx"), lake, as_of).collect()
    again = ingest.run(spark, files, empty, lake, as_of).ledger.drop("parquet_path")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_ingest_summary_on_empty_folder(spark, tmp_path):
    empty_files = spark.createDataFrame([], "path string, modification_time timestamp_ntz, length bigint, content binary")
    run = ingest.run(spark, empty_files, spark.createDataFrame([], LEDGER_SCHEMA), str(tmp_path / "lake"), datetime(2026, 7, 2))
    s = run.summary.first()
    assert (s.files, s.status) == (0, "no_files")


def test_run_on_test_tables(spark, sf_dir, duck):
    run = jobs._run(spark, sf_dir)
    s = run.summary.first()
    workbooks = duck.execute(r"""SELECT count(*) FROM inbox_files WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1),
        '\.(xlsx|xlsm|xls|xlsb)$', 'i') AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '~$')""").fetchone()[0]
    assert s.files == workbooks == s.processed + s.errors + s.skipped
    profiles = jobs.lake_sink.stored_null_counts(run.tables, run.cells, run.columns)
    for t in run.tables.limit(3).collect():
        stored = spark.read.parquet(t.parquet_path)
        expected = {c: stored.filter(F.col(f"`{c}`").isNull()).count() for c in stored.columns if c != "_sheet_row"}
        got = {r.column_name: r.missing for r in profiles.filter(F.col("path") == t.path).collect()}
        assert got == expected


def test_duplicate_files_and_orphans(spark):
    same = _good(2)
    files = files_frame(spark, [("file:/in/a.xlsx", same), ("file:/in/b/a copy.xlsx", same),
                                ("file:/in/c.xlsx", _good(3)), ("file:/in/~$a.xlsx", same)])
    got = sorted((r.path, r.copies, r.first_path) for r in ingest.duplicate_files(files).collect())
    assert got == [("file:/in/a.xlsx", 2, "file:/in/a.xlsx"), ("file:/in/b/a copy.xlsx", 2, "file:/in/a.xlsx")]
    ledger = spark.createDataFrame([("file:/in/gone.xlsx", "gone.xlsx", "h", "gone", "p", datetime(2026, 1, 1), 1, 1, 1, "success"),
                                    ("file:/in/c.xlsx", "c.xlsx", "h", "c", "p", datetime(2026, 1, 2), 1, 1, 1, "success"),
                                    ("file:/in/old.xlsx", "old.xlsx", "", None, None, datetime(2026, 1, 3), None, None, None, "error: x")],
                                   LEDGER_SCHEMA)
    assert [r.file_path for r in ingest.orphaned_tables(files, ledger).collect()] == ["file:/in/gone.xlsx"]
    volume = {r.day.isoformat(): (r.loaded, r.failed, r.rows) for r in ingest.daily_volume(ledger).collect()}
    assert volume == {"2026-01-01": (1, 0, 1), "2026-01-02": (1, 0, 1), "2026-01-03": (0, 1, None)}


def test_size_limit_fails_before_decoding(spark, tmp_path):
    items = [("file:/in/big.xlsx", _good(50)), ("file:/in/small.xls", b"\xd0\xcf")]
    run = ingest.run(spark, files_frame(spark, items), spark.createDataFrame([], LEDGER_SCHEMA),
                     str(tmp_path / "lake"), datetime(2026, 7, 2), size_limit=100)
    reasons = {r.path: r.reason for r in run.details.collect()}
    # The first class that applies wins: an oversized legacy file is too_large.
    assert reasons == {"file:/in/big.xlsx": "too_large", "file:/in/small.xls": "unsupported"}
    assert set(reasons.values()) <= set(ingest.FAILURE_ORDER)
    assert run.cells.count() == 0


def test_folder_is_loaded_from_its_path(spark, tmp_path):
    from sheetlake.streaming.ingest import load_folder

    from .workbook_fixtures import workbook

    rows = '<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c r="A2"><v>{}</v></c></row>'
    for name, value in (("x/report.xlsx", 5), ("y/deep/report.xlsx", 6)):
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(workbook(rows.format(value)))
    (tmp_path / "in" / "bad.xlsx").write_bytes(b"no workbook")
    folder, lake = str(tmp_path / "in"), str(tmp_path / "lake")
    outcomes = lambda run: sorted((r.file_name, r.outcome) for r in run.details.collect())
    first = load_folder(spark, folder, lake, "2026-07-02 00:00:00")
    assert outcomes(first) == [("bad.xlsx", "error"), ("report.xlsx", "processed"), ("report.xlsx", "processed")]
    tables = [spark.read.parquet(r.parquet_path).first() for r in first.tables.collect()]
    assert sorted(t[1] for t in tables) == [5, 6]
    (tmp_path / "in" / "x" / "report.xlsx").write_bytes(workbook(rows.format(7)))
    second = load_folder(spark, folder, lake, "2026-07-02 00:00:00")
    assert outcomes(second) == [("bad.xlsx", "error"), ("report.xlsx", "processed"), ("report.xlsx", "skipped")]
