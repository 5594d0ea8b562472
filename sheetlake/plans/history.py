"""Jobs that put listing, ledger and watcher events together over time.

Each job takes ``(spark, data_dir)``; the SQL constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history
from ..sources.tables import read_table

LAST_DAY = "2026-07-01"

LOAD_AUDIT_SQL = """
SELECT l.file_path, l.processed_at, e.event_id, e.event_type, e.event_time,
       epoch_us(l.processed_at - e.event_time) / 1e6 AS quiet_seconds
FROM ingest_ledger l LEFT JOIN LATERAL (
  SELECT event_id, event_type, event_time FROM file_events
  WHERE path = l.file_path AND NOT is_directory AND event_time <= l.processed_at
  ORDER BY event_time DESC, event_id DESC LIMIT 1) e ON true
"""

_LABELLED = r"""
WITH labelled AS (
  SELECT f.*, regexp_matches(regexp_extract(path, '([^/]*)$', 1), '\.(xlsx|xlsm|xls|xlsb)$', 'i')
         AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '~$') AS workbook,
         l.processed_at AS loaded_at
  FROM inbox_files f LEFT JOIN ingest_ledger l
    ON l.file_path = f.path AND l.status = 'success' AND l.file_hash = md5(f.content)
)
"""

FOLDER_OVERVIEW_SQL = _LABELLED + """
, places AS (
  SELECT array_to_string(string_split(path, '/')[1:n], '/') AS folder, labelled.*
  FROM labelled, LATERAL (SELECT unnest(range(1, len(string_split(path, '/')))) AS n)
)
SELECT folder, count(*) AS files, sum(length) AS bytes, max(modification_time) AS last_saved,
       count(*) FILTER (workbook) AS workbooks, count(*) FILTER (workbook AND loaded_at IS NOT NULL) AS up_to_date
FROM places WHERE folder <> '' GROUP BY folder
"""

INGEST_BACKLOG_SQL = _LABELLED + f"""
, days AS (
  SELECT unnest(generate_series((SELECT min(modification_time)::DATE FROM labelled WHERE workbook), DATE '{LAST_DAY}',
                                INTERVAL 1 DAY))::DATE AS day
)
SELECT day, count(path) AS waiting, coalesce(sum(length), 0) AS bytes, min(modification_time) AS oldest
FROM days LEFT JOIN labelled ON workbook AND modification_time <= day + INTERVAL 1 DAY
  AND (loaded_at IS NULL OR loaded_at > day + INTERVAL 1 DAY)
GROUP BY day
"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What had last happened to each file when it was loaded."""
    return history.last_event_before_load(read_table(spark, data_dir, "ingest_ledger"),
                                          read_table(spark, data_dir, "file_events"))


def folder_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every folder of the watched tree holds, and how much of it is loaded."""
    return history.folder_totals(read_table(spark, data_dir, "inbox_files"), read_table(spark, data_dir, "ingest_ledger"))


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many saved workbooks were still waiting to be loaded at the end of each day."""
    return history.daily_backlog(read_table(spark, data_dir, "inbox_files"), read_table(spark, data_dir, "ingest_ledger"),
                                 LAST_DAY)
