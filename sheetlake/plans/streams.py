"""Streaming jobs over the watcher log and the watched tree.

Each job takes ``(spark, data_dir)`` and reads its table from ``data_dir`` as a
file stream (only that table's files are picked up), runs to the end of the
available input with a checkpoint under the shared work folder, and returns the
final result read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_folder
from ..sources.tables import read_table, stream_source
from ..streaming import events as ev
from ..streaming import ingest as stream_ingest
from .ingest import AS_OF

STREAM_EVENT_DEDUP_SQL = """
SELECT DISTINCT event_id, path, event_type, is_directory, event_time, dest_path FROM file_events
"""

EVENT_RATE_WINDOWS_SQL = """
WITH d AS (SELECT DISTINCT event_id, path, event_type, event_time FROM file_events)
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       event_type, count(DISTINCT event_id) AS events, count(DISTINCT path) AS paths
FROM d GROUP BY 1, 2, 3
"""

EVENT_DEBOUNCE_SQL = r"""
WITH e AS (
  SELECT DISTINCT event_id, path, event_time FROM file_events
  WHERE NOT is_directory AND event_type IN ('created', 'modified')
    AND regexp_matches(regexp_extract(path, '([^/]*)$', 1), '\.(xlsx|xls|xlsm|xlsb)$', 'i')
), g AS (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY path ORDER BY event_time) > INTERVAL 5 SECOND
                 THEN 1 ELSE 0 END AS brk
  FROM e
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY path ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS burst FROM g
)
SELECT path, min(event_time) AS burst_start, max(event_time) AS burst_end,
       max(event_time) + INTERVAL 5 SECOND AS released_at, count(DISTINCT event_id) AS events
FROM s GROUP BY path, burst
"""

DELETION_WATCH_SQL = r"""
WITH d AS (
  SELECT DISTINCT event_id, path, event_time FROM file_events
  WHERE event_type = 'deleted' AND NOT is_directory AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '~$')
), w AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, event_time) - INTERVAL 10 MINUTE * i AS window_start, event_id, path
  FROM d CROSS JOIN range(6) AS t(i)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT event_id) AS events,
       count(DISTINCT path) AS files, count(DISTINCT regexp_extract(path, '^(.*)/', 1)) AS folders
FROM w GROUP BY window_start
"""

APPROX_DISTINCT_PATHS_SQL = """
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT path) AS paths FROM file_events GROUP BY 1
"""


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watcher events as a stream."""
    return ev.read_events(spark, *stream_source(spark, data_dir, "file_events"))


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watcher events with repeated event ids removed, written by a checkpointed stream."""
    folder = work_folder(spark, "events-dedup")
    ev.write_deduplicated(_events(spark, data_dir), f"{folder}/table", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/table")


def event_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event and path counts per event type, by event time, from a stream."""
    folder = work_folder(spark, "event-rates")
    ev.write_hourly_rates(_events(spark, data_dir), f"{folder}/log", f"{folder}/checkpoint")
    return ev.read_hourly_rates(spark, f"{folder}/log")


def deletion_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files deleted within an hour, for a new hour every ten minutes, from a stream."""
    folder = work_folder(spark, "deletions")
    ev.log_deletions(_events(spark, data_dir), f"{folder}/log", f"{folder}/checkpoint")
    return ev.deletion_windows(spark, f"{folder}/log")


def event_debounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of workbook events per path, each released after five quiet seconds."""
    folder = work_folder(spark, "debounce")
    ev.write_workbook_events(_events(spark, data_dir), f"{folder}/log", f"{folder}/checkpoint")
    return ev.bursts(ev.read_workbook_events(spark, f"{folder}/log"))


def live_debounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release workbook paths while the watch runs, each after five seconds without another arrival."""
    folder = work_folder(spark, "live-debounce")
    events = _events(spark, data_dir)
    ev.await_quiet(ev.watch_live(events, f"{folder}/log", f"{folder}/checkpoint"))
    return ev.live_releases(spark, f"{folder}/log")


def watch_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the watched tree as a stream of arriving files; returns the final ledger."""
    folder = work_folder(spark, "watch-ingest")
    files = read_table(spark, data_dir, "inbox_files")
    source, file_glob = stream_source(spark, data_dir, "inbox_files")
    ledger = stream_ingest.watch_files(
        spark, source, f"{folder}/lake", f"{folder}/checkpoint", read_table(spark, data_dir, "ingest_ledger"),
        files.select("path"), AS_OF, file_glob=file_glob)
    return ledger.drop("parquet_path")


def debounced_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debounce watcher events, then ingest each released workbook path; returns the final ledger."""
    folder = work_folder(spark, "debounced-ingest")
    ev.write_workbook_events(_events(spark, data_dir), f"{folder}/log", f"{folder}/checkpoint")
    released = ev.bursts(ev.read_workbook_events(spark, f"{folder}/log"))
    ledger = stream_ingest.ingest_released(
        spark, f"{folder}/lake", read_table(spark, data_dir, "ingest_ledger"),
        read_table(spark, data_dir, "inbox_files"), released, AS_OF)
    return ledger.drop("parquet_path")


def approx_distinct_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paths touched per day: a sketch for busy days, exact counts for quiet ones."""
    events = read_table(spark, data_dir, "file_events")
    return ev.daily_distinct_paths(events)
