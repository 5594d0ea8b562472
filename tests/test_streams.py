"""Streams over the watcher log and the watched tree, against batch statements of the same result."""

import os
import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from sheetlake.operators import ingest
from sheetlake.plans import ingest as ingest_jobs
from sheetlake.plans import streams
from sheetlake.sources.files import make_folder, move_files
from sheetlake.streaming import events as ev
from sheetlake.streaming import ingest as stream_ingest

from .conftest import assert_same_rows, rows_of_duck, rows_of_spark
from .workbook_fixtures import MESSY_ROWS, MESSY_SHARED, workbook


def test_dedup_matches_sql_and_restart_adds_nothing(spark, sf_dir, duck, tmp_path):
    got = streams.stream_event_dedup(spark, sf_dir)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck, streams.STREAM_EVENT_DEDUP_SQL))
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    ev.write_deduplicated(ev.read_events(spark, sf_dir, "file_events.parquet"), table, ck)
    first = spark.read.parquet(table).count()
    ev.write_deduplicated(ev.read_events(spark, sf_dir, "file_events.parquet"), table, ck)
    assert spark.read.parquet(table).count() == first


def test_rates_and_bursts_match_sql(spark, sf_dir, duck):
    assert_same_rows(rows_of_spark(streams.event_rate_windows(spark, sf_dir)),
                     rows_of_duck(duck, streams.EVENT_RATE_WINDOWS_SQL))
    assert_same_rows(rows_of_spark(streams.event_debounce(spark, sf_dir)),
                     rows_of_duck(duck, streams.EVENT_DEBOUNCE_SQL))


def arrivals(spark, tmp_path, *batches):
    """A folder with one file of made-up watcher events per batch, in order of arrival."""
    folder = tmp_path / "events"
    for i, rows in enumerate(batches):
        stage = str(tmp_path / f"stage-{time.time_ns()}")
        spark.createDataFrame(rows, ev.EVENT_SCHEMA).coalesce(1).write.parquet(stage)
        make_folder(spark, str(folder))
        move_files(spark, stage, str(folder), ".parquet")
    return str(folder)


T0 = datetime(2026, 3, 1, 12, 0, 0)
A = "file:/w/a.xlsx"


def event(number, seconds, path=A, kind="modified", folder=False):
    return (number, path, kind, folder, T0 + timedelta(seconds=seconds), None)


def bursts_of(spark, folder, tmp_path, **options):
    log, ck = str(tmp_path / "log"), str(tmp_path / "ck")
    ev.write_workbook_events(ev.read_events(spark, folder, **options), log, ck)
    got = ev.bursts(ev.read_workbook_events(spark, log)).collect()
    return sorted(((r.burst_start - T0).total_seconds(), (r.burst_end - T0).total_seconds(),
                   (r.released_at - T0).total_seconds(), r.events) for r in got)


def test_debounce_gap_rule(spark, tmp_path):
    # Events at 0, 5 and 11 s (a repeat of the 5 s event arrives late), a directory
    # event and a csv file that must be ignored.
    folder = arrivals(spark, tmp_path, [event(1, 0, kind="created"), event(3, 11), event(2, 5), event(2, 5),
                                        event(4, 0, "file:/w", folder=True), event(5, 0, "file:/w/b.csv")])
    assert bursts_of(spark, folder, tmp_path) == [(0, 5, 10, 2), (11, 11, 16, 1)]


def test_late_events_join_their_burst_in_any_batch(spark, tmp_path):
    month = 30 * 86400
    batches = [[event(1, 0), event(2, month)], [event(3, -3 * month), event(2, month)], [event(4, 4), event(5, -3 * month + 5)]]
    folder = arrivals(spark, tmp_path, *batches)
    expected = [(-3 * month, -3 * month + 5, -3 * month + 10, 2), (0, 4, 9, 2), (month, month, month + 5, 1)]
    assert bursts_of(spark, folder, tmp_path, max_files_per_trigger=1) == expected
    # The same checkpoint takes up later arrivals.
    arrivals(spark, tmp_path, [event(6, 8)])
    assert bursts_of(spark, folder, tmp_path)[1] == (0, 8, 13, 3)


def test_live_watch_releases_quiet_paths_and_resumes(spark, tmp_path):
    log, ck = str(tmp_path / "log"), str(tmp_path / "ck")
    folder = arrivals(spark, tmp_path, [event(1, 0), event(2, -10 ** 7), event(3, 1, "file:/w/b.xlsx")])
    first = ev.watch_live(ev.read_events(spark, folder), log, ck, delay_seconds=6)
    first[0].processAllAvailable()
    while not first[1].recentProgress:
        time.sleep(0.1)
    for query in first:
        query.stop()
    # Stopped while both paths wait: nothing is released yet, and nothing is forgotten.
    arrivals(spark, tmp_path, [event(4, 2), event(4, 2)])
    ev.await_quiet(ev.watch_live(ev.read_events(spark, folder), log, ck, delay_seconds=2), timeout=60)
    got = {r.path: (r.events, r.last_event, r.releases >= 1) for r in ev.live_releases(spark, log).collect()}
    assert got == {A: (3, T0 + timedelta(seconds=2), True), "file:/w/b.xlsx": (1, T0 + timedelta(seconds=1), True)}


def test_approx_distinct_paths_error_bound(spark, sf_dir, duck):
    got = {r.day: r.paths for r in streams.approx_distinct_paths(spark, sf_dir).collect()}
    exact = dict(duck.execute(streams.APPROX_DISTINCT_PATHS_SQL).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n <= 100 else abs(got[day] - n) <= 0.1 * n


def _ledger_rows(df):
    return sorted(tuple(r) for r in df.drop("parquet_path").collect())


def test_watch_stream_in_several_batches_equals_one_run(spark, sf_dir, tmp_path):
    table = pq.read_table(os.path.join(sf_dir, "inbox_files.parquet"))
    folder = tmp_path / "arrivals"
    folder.mkdir()
    step = max(1, table.num_rows // 3)
    for i in range(0, table.num_rows, step):
        pq.write_table(table.slice(i, step), str(folder / f"part-{i:05d}.parquet"))
    files = spark.read.parquet(os.path.join(sf_dir, "inbox_files.parquet"))
    initial = spark.read.parquet(os.path.join(sf_dir, "ingest_ledger.parquet"))
    lake, ck = str(tmp_path / "lake"), str(tmp_path / "ck")
    streamed = stream_ingest.watch_files(spark, str(folder), lake, ck, initial, files.select("path"),
                                         ingest_jobs.AS_OF, max_files_per_trigger=1)
    batch = ingest_jobs.workbook_ingest_run(spark, sf_dir)
    assert _ledger_rows(streamed) == _ledger_rows(batch)
    again = stream_ingest.watch_files(spark, str(folder), lake, ck, initial, files.select("path"),
                                      ingest_jobs.AS_OF, max_files_per_trigger=1)
    assert _ledger_rows(again) == _ledger_rows(batch)


def test_debounced_ingest_equals_run_over_released_paths(spark, sf_dir, tmp_path):
    streamed = streams.debounced_ingest(spark, sf_dir)
    released = streams.event_debounce(spark, sf_dir).select("path").distinct()
    files = spark.read.parquet(os.path.join(sf_dir, "inbox_files.parquet"))
    initial = spark.read.parquet(os.path.join(sf_dir, "ingest_ledger.parquet"))
    run = ingest.run(spark, files.join(released, "path", "left_semi"), initial, str(tmp_path / "lake"),
                     ingest_jobs.AS_OF, listing=files.select("path"))
    assert _ledger_rows(streamed) == _ledger_rows(run.ledger)


def test_hourly_rates_over_batches_with_late_rows(spark, tmp_path):
    t0 = datetime(2026, 3, 1, 10, 15)
    # Made-up watcher events in two arrivals: the second repeats event 2 and brings
    # an event 100 days older than anything before it.
    first = [(1, "file:/a.xlsx", "modified", False, t0, None), (2, "file:/b.xlsx", "modified", False, t0, None),
             (3, "file:/a.xlsx", "created", False, t0 + timedelta(hours=1), None)]
    second = [(2, "file:/b.xlsx", "modified", False, t0, None),
              (4, "file:/a.xlsx", "modified", False, t0 - timedelta(days=100), None),
              (5, "file:/a.xlsx", "modified", False, t0 + timedelta(minutes=5), None)]
    folder = tmp_path / "events"
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, ev.EVENT_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
        move_files(spark, str(tmp_path / f"stage{i}"), str(folder), ".parquet")
    ev.write_hourly_rates(ev.read_events(spark, str(folder), max_files_per_trigger=1),
                          str(tmp_path / "log"), str(tmp_path / "ck"))
    got = {(r.window_start, r.event_type): (r.events, r.paths) for r in ev.read_hourly_rates(spark, str(tmp_path / "log")).collect()}
    hour = datetime(2026, 3, 1, 10)
    assert got == {(hour, "modified"): (3, 2), (hour + timedelta(hours=1), "created"): (1, 1),
                   (hour - timedelta(days=100), "modified"): (1, 1)}


def test_deletion_windows_match_sql(spark, sf_dir, duck):
    assert_same_rows(rows_of_spark(streams.deletion_watch(spark, sf_dir)), rows_of_duck(duck, streams.DELETION_WATCH_SQL))


def test_deletion_windows_are_corrected_while_the_watch_runs(spark, tmp_path):
    log, ck = str(tmp_path / "log"), str(tmp_path / "ck")

    def counts():
        return {(r.window_start - T0).total_seconds() / 60: (r.events, r.files, r.folders)
                for r in ev.deletion_windows(spark, log).collect()}

    lock, changed, folder_gone = event(7, 0, "file:/w/~$a.xlsx", "deleted"), event(8, 0), event(9, 0, "file:/w", "deleted", True)
    folder = arrivals(spark, tmp_path, [event(1, 0, kind="deleted"), event(2, 600, "file:/v/b.csv", "deleted"), lock, changed, folder_gone])
    running = ev.log_deletions(ev.read_events(spark, folder), log, ck, every="1 second")
    running.processAllAvailable()
    both = {start: (2, 2, 2) for start in range(-40, 1, 10)}
    assert counts() == {-50: (1, 1, 1), 10: (1, 1, 1)} | both
    # A late row of the same file and a repeated one arrive while the watch runs.
    arrivals(spark, tmp_path, [event(3, 599, kind="deleted"), event(1, 0, kind="deleted")])
    running.processAllAvailable()
    running.stop()
    corrected = {-50: (2, 1, 1), 10: (1, 1, 1)} | {start: (3, 2, 2) for start in both}
    assert counts() == corrected
    ev.log_deletions(ev.read_events(spark, folder), log, ck)
    assert counts() == corrected


@pytest.fixture(scope="module")
def table_folders(spark, tmp_path_factory):
    """Tables saved as folders of several files: made-up watcher events of one workbook, and the workbook."""
    data = tmp_path_factory.mktemp("tables")
    events = [event(1, 0, kind="created"), event(2, 3), event(2, 3), event(3, 60), event(4, 0, "file:/w/b.csv", "deleted")]
    content = workbook(MESSY_ROWS, MESSY_SHARED)
    for name, rows, schema in (("file_events", events, ev.EVENT_SCHEMA),
                               ("inbox_files", [(A, T0, len(content), content)], stream_ingest.FILE_SCHEMA),
                               ("ingest_ledger", [], ingest.LEDGER_SCHEMA)):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{data}/{name}.parquet")
    return str(data)


@pytest.mark.parametrize("job, columns, expected", [
    (streams.watch_stream_ingest, ["file_path", "status", "row_count"], {(A, "success", 3)}),
    (streams.debounced_ingest, ["file_path", "status", "row_count"], {(A, "success", 3)}),
    (streams.deletion_watch, ["window_start", "events", "files", "folders"],
     {(T0 - timedelta(minutes=m), 1, 1, 1) for m in range(0, 60, 10)}),
    (streams.event_debounce, ["path", "burst_start", "events"], {(A, T0, 2), (A, T0 + timedelta(seconds=60), 1)}),
    (streams.event_rate_windows, ["window_start", "event_type", "events", "paths"],
     {(T0, "created", 1, 1), (T0, "modified", 2, 1), (T0, "deleted", 1, 1)}),
    (streams.live_debounce, ["path", "events", "last_event"], {(A, 3, T0 + timedelta(seconds=60))}),
    (streams.stream_event_dedup, ["event_id"], {(1,), (2,), (3,), (4,)}),
])
def test_streams_read_tables_saved_as_folders(spark, table_folders, job, columns, expected):
    assert {tuple(r) for r in job(spark, table_folders).select(*columns).collect()} == expected
