"""Workbook ingest jobs over ``inbox_files`` (the watched tree) and ``ingest_ledger``.

Each job takes ``(spark, data_dir)``.  Jobs that write take a fresh lake folder
under the session's shared work folder.  The run date is fixed by ``AS_OF`` so
results are reproducible.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import names as N
from ..operators import ingest, sheets
from ..session import work_folder
from ..sources import files as src_files
from ..sources import workbooks as wb
from ..sources.tables import read_table
from ..sinks import lake as lake_sink

AS_OF = datetime(2026, 7, 2, 0, 0, 0)
RETENTION_DAYS = 30

WORKBOOK_DISCOVER_SQL = r"""
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, length / 1048576.0 AS size_mib, modification_time
FROM inbox_files
WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '\.(xlsx|xlsm|xls|xlsb)$', 'i')
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '~$')
"""

FILE_FINGERPRINT_SQL = """
SELECT path, md5(content) AS file_hash, length FROM inbox_files
"""

CHANGE_DETECTION_SQL = r"""
WITH w AS (
  SELECT path, md5(content) AS file_hash FROM inbox_files
  WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '\.(xlsx|xlsm|xls|xlsb)$', 'i')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '~$')
)
SELECT w.path, w.file_hash,
       CASE WHEN l.file_path IS NULL THEN 'new'
            WHEN l.status IS DISTINCT FROM 'success' THEN 'retry'
            WHEN l.file_hash = w.file_hash THEN 'unchanged'
            ELSE 'changed' END AS change
FROM w LEFT JOIN ingest_ledger l ON l.file_path = w.path
"""

INGESTED_TABLES_SQL = """
SELECT file_path, file_name, table_name, processed_at, row_count, column_count
FROM ingest_ledger WHERE status = 'success' ORDER BY processed_at DESC, file_path
"""

RETENTION_SWEEP_SQL = """
SELECT file_path, table_name, processed_at, status FROM ingest_ledger
WHERE processed_at < TIMESTAMP '2026-07-02 00:00:00' - INTERVAL 30 DAY
"""

INGEST_STATUS_SQL = r"""
WITH w AS (
  SELECT path, md5(content) AS file_hash FROM inbox_files
  WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '\.(xlsx|xlsm|xls|xlsb)$', 'i')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '~$')
)
SELECT
  (SELECT count(*) FROM w WHERE NOT EXISTS (
     SELECT 1 FROM ingest_ledger l WHERE l.file_path = w.path AND l.file_hash = w.file_hash AND l.status = 'success')) AS pending_files,
  (SELECT count(*) FROM ingest_ledger WHERE status = 'success') AS tables,
  (SELECT table_name FROM ingest_ledger WHERE status = 'success' ORDER BY processed_at DESC, file_path LIMIT 1) AS latest_table,
  (SELECT max(processed_at) FROM ingest_ledger) AS last_processed_at
"""


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inbox_files")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_ledger")


def workbook_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook files of the watched tree with name, size in MiB and modification time."""
    return src_files.discover(_files(spark, data_dir))


def file_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 of every file's bytes, any extension."""
    return src_files.fingerprint(_files(spark, data_dir))


def change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workbook labelled new, changed, retry or unchanged against the ledger."""
    return ingest.listing_state(_files(spark, data_dir), _ledger(spark, data_dir)).select("path", "file_hash", "change")


def derive_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lake table name per workbook file, clashes resolved."""
    files, ledger = _files(spark, data_dir), _ledger(spark, data_dir)
    return ingest.table_names(src_files.workbooks(files).select("path", "file_name"), ledger)


def ingested_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables the ledger records as loaded, newest first."""
    return ingest.ingested_tables(_ledger(spark, data_dir))


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending workbooks, loaded tables, latest table and last load time."""
    return ingest.status_report(_files(spark, data_dir), _ledger(spark, data_dir))


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded cells and status of every .xlsx/.xlsm file, staged under the work folder."""
    files = _files(spark, data_dir)
    name = N.file_name(F.col("path"))
    decodable = files.filter(name.rlike(r"(?i)\.(xlsx|xlsm)$") & ~name.startswith(N.LOCK_PREFIX))
    stage = work_folder(spark, "decoded-cells")
    wb.decode(decodable).write.parquet(stage)
    return spark.read.parquet(stage)


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty cell of the first sheet of every readable workbook.

    Unreadable files are written with their reason to a quarantine folder.
    """
    decoded = _decoded(spark, data_dir)
    wb.status_of(decoded).filter(F.col("error").isNotNull()).write.parquet(work_folder(spark, "workbook-quarantine"))
    return wb.cells_of(decoded)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """One type per workbook column, inferred from its cell values."""
    return sheets.column_types(wb.cells_of(_decoded(spark, data_dir)))


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, unique column names from raw workbook headers."""
    named = sheets.column_names(sheets.column_types(wb.cells_of(_decoded(spark, data_dir))))
    return named.select("path", "col", "header", "column_name")


def workbook_clean_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and schema of each decoded workbook's cleaned table."""
    decoded = _decoded(spark, data_dir)
    cells = wb.cells_of(decoded)
    readable = wb.status_of(decoded).filter(F.col("error").isNull())
    return sheets.shapes(readable, cells, sheets.column_names(sheets.column_types(cells)))


def _run(spark: SparkSession, data_dir: str, lake: str | None = None, as_of=AS_OF, ledger=None) -> ingest.IngestRun:
    lake = lake or work_folder(spark, "lake")
    ledger = _ledger(spark, data_dir) if ledger is None else ledger
    return ingest.run(spark, _files(spark, data_dir), ledger, lake, as_of)


def workbook_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new, changed and failed workbooks into lake tables; return the new ledger."""
    return _run(spark, data_dir).ledger


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of processed, failed and skipped workbooks of one run."""
    return _run(spark, data_dir).summary


def ingest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks a run cannot load, with a reason class each."""
    details = _run(spark, data_dir).details
    return details.filter(F.col("outcome") == "error").select("path", "reason")


def loaded_table_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of every table a run loaded."""
    result = _run(spark, data_dir)
    return lake_sink.stored_null_counts(result.tables, result.cells, result.columns)


def rescan_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A second run over an unchanged tree: loads nothing, fails the known-bad files again."""
    lake = work_folder(spark, "lake")
    first = _run(spark, data_dir, lake=lake)
    second = _run(spark, data_dir, lake=lake, as_of=datetime(2026, 7, 2, 1, 0, 0), ledger=first.ledger)
    return second.summary


def retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire ledger rows older than 30 days; publish the ledger without them."""
    lake = work_folder(spark, "lake")
    expired, _kept = lake_sink.retention_sweep(spark, _ledger(spark, data_dir), lake, AS_OF, RETENTION_DAYS)
    return expired.select("file_path", "table_name", "processed_at", "status")


DUPLICATE_WORKBOOKS_SQL = r"""
WITH w AS (
  SELECT path, md5(content) AS file_hash FROM inbox_files
  WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '\.(xlsx|xlsm|xls|xlsb)$', 'i')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '~$')
), g AS (SELECT file_hash, count(*) AS copies, min(path) AS first_path FROM w GROUP BY file_hash HAVING count(*) > 1)
SELECT w.path, w.file_hash, g.copies, g.first_path FROM w JOIN g USING (file_hash)
"""

ORPHANED_TABLES_SQL = """
SELECT file_path, table_name, parquet_path, processed_at FROM ingest_ledger l
WHERE status = 'success' AND NOT EXISTS (SELECT 1 FROM inbox_files f WHERE f.path = l.file_path)
"""

INGEST_DAILY_VOLUME_SQL = """
SELECT CAST(processed_at AS DATE) AS day,
       count(*) FILTER (WHERE status = 'success') AS loaded,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'success') AS failed,
       CAST(sum(row_count) FILTER (WHERE status = 'success') AS BIGINT) AS rows,
       CAST(sum(file_size_bytes) FILTER (WHERE status = 'success') AS BIGINT) AS bytes
FROM ingest_ledger GROUP BY 1 ORDER BY 1
"""


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks whose bytes repeat under other paths, so the same data is not loaded twice."""
    return ingest.duplicate_files(_files(spark, data_dir))


def orphaned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded tables whose source workbook has left the tree."""
    return ingest.orphaned_tables(_files(spark, data_dir), _ledger(spark, data_dir))


def ingest_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads, failures, rows and bytes per day, from the ledger."""
    return ingest.daily_volume(_ledger(spark, data_dir))
