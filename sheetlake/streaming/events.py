"""Structured Streaming over the folder watcher's event log.

Sources are file streams (``readStream``) over folders of Parquet event files;
every query is checkpointed so a restart resumes where it stopped.  Replays use
``availableNow`` triggers.

* ``dedup_stream``: one row per event id; late rows are kept however late, so
  the key state is not bounded by time (use the RocksDB state store).
* ``write_hourly_rates`` and ``write_workbook_events`` keep no state at all: each
  micro-batch leaves its distinct events in a log, and hourly rates and bursts
  are distributed aggregates over the log.  An event counts where its time says,
  however late and in whatever batch it arrives.
* ``watch_live``: releases a path once it has been quiet for some seconds of
  wall-clock time.  State is one small row per waiting path.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions import names as N
from ..session import ship_package

EVENT_SCHEMA = ("event_id bigint, path string, event_type string, is_directory boolean, "
                "event_time timestamp_ntz, dest_path string")


def read_events(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """A file stream of watcher events from the Parquet files of ``folder``.

    ``file_glob`` restricts the stream to matching file names, for a folder that
    holds other tables too; ``recursive`` also picks up files in sub-folders.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", str(recursive).lower())
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(query, timeout: float | None = None):
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query


# ---------------------------------------------------------------- de-duplication

def dedup_stream(events: DataFrame) -> DataFrame:
    """Drop repeated rows of the same event id (any of the copies is kept)."""
    return events.dropDuplicates(["event_id"])


def write_deduplicated(events: DataFrame, table: str, checkpoint: str):
    """Run the de-duplicated stream into a Parquet table until the input is drained.

    The file sink commits each micro-batch exactly once through its metadata
    log, so a restart from ``checkpoint`` never repeats rows.
    """
    query = (dedup_stream(events).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table))
    return _run(query)


# ---------------------------------------------------------------- hourly rates

RATES_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, event_type string, events bigint, paths bigint"


def log_writer(log: str, *columns: str | Column) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer of a micro-batch's distinct rows under ``<log>/batch=<id>``.

    A replayed batch writes the same folder again.  Rows repeated in other
    batches are dropped when the log is read.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns).distinct().write.mode("overwrite").parquet(f"{log}/batch={batch_id:010d}")

    return write


def _write_log(events: DataFrame, log: str, checkpoint: str, *columns: str | Column):
    query = (events.writeStream.outputMode("append").foreachBatch(log_writer(log, *columns))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query)


def write_hourly_rates(events: DataFrame, log: str, checkpoint: str):
    """Run the watcher stream into a log of distinct events with their hour until the input is drained."""
    hour = F.date_trunc("hour", F.col("event_time")).cast("timestamp_ntz").alias("window_start")
    return _write_log(events, log, checkpoint, "event_id", hour, "event_type", "path")


def read_hourly_rates(spark: SparkSession, log: str) -> DataFrame:
    """Distinct events and paths per (hour, event type) from the log.

    Event ids are made distinct first, then distinct paths are counted per key
    in partial aggregates, so a busy hour or path is never gathered whole.
    """
    logged = (spark.read.schema("event_id bigint, window_start timestamp_ntz, event_type string, path string")
              .parquet(f"{log}/batch=*").dropDuplicates(["event_id"]))
    per_path = logged.groupBy("window_start", "event_type", "path").agg(F.count("*").alias("events"))
    return per_path.groupBy("window_start", "event_type").agg(
        F.sum("events").alias("events"), F.count("path").alias("paths")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "event_type", F.col("events").cast("bigint").alias("events"), F.col("paths").cast("bigint").alias("paths"))


# ---------------------------------------------------------------- deletions

def log_deletions(events: DataFrame, log: str, checkpoint: str, every: str | None = None):
    """Log deleted files (no folders, no lock files) from the watcher stream.

    With ``every``, a processing interval, the query runs until it is stopped and
    ``deletion_windows`` can be read meanwhile; without, it ends with the input.
    No state is kept for any window, and a restart from ``checkpoint`` repeats nothing.
    """
    gone = events.filter((F.col("event_type") == "deleted") & ~F.col("is_directory")
                         & ~N.file_name(F.col("path")).startswith(N.LOCK_PREFIX))
    columns = ["event_id", "path", "event_time"]
    if every is None:
        return _write_log(gone, log, checkpoint, *columns)
    return (gone.writeStream.foreachBatch(log_writer(log, *columns))
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())


def deletion_windows(spark: SparkSession, log: str, slots: int = 6, slot_minutes: int = 10) -> DataFrame:
    """Deleted files per window of ``slots`` times ``slot_minutes``; a new window starts every ``slot_minutes``.

    Late events count where their time says, so a window given before is corrected by
    the next read.  Events are counted per slot and path before they are copied to the windows of the slot.
    """
    logged = read_workbook_events(spark, log)
    slot = F.window("event_time", f"{slot_minutes} minutes")["start"]
    per_slot = logged.groupBy(slot.alias("slot"), "path").agg(F.count("*").alias("events"))
    step = F.expr(f"INTERVAL {slot_minutes} MINUTES")
    starts = F.explode(F.array(*[F.col("slot") - step * i for i in range(slots)])).alias("window_start")
    per_path = per_slot.select(starts, "path", "events").groupBy("window_start", "path").agg(F.sum("events").alias("events"))
    folder = F.regexp_extract("path", "(?s)^(.*)/", 1).alias("folder")
    per_folder = per_path.groupBy("window_start", folder).agg(F.sum("events").alias("events"), F.count("*").alias("files"))
    return per_folder.groupBy("window_start").agg(
        F.sum("events").alias("events"), F.sum("files").alias("files"), F.count("*").alias("folders")).select(
        "window_start", (F.col("window_start") + step * slots).alias("window_end"), "events", "files", "folders")


# ---------------------------------------------------------------- debounce

BURST_SCHEMA = ("path string, burst_start timestamp_ntz, burst_end timestamp_ntz, "
                "released_at timestamp_ntz, events bigint")
LOGGED_EVENT_SCHEMA = "event_id bigint, path string, event_time timestamp_ntz"


def workbook_events(events: DataFrame) -> DataFrame:
    """Created/modified events on workbook files (lock files included), not directories."""
    name = N.file_name(F.col("path"))
    return events.filter(~F.col("is_directory")
                         & F.col("event_type").isin("created", "modified")
                         & name.rlike(r"(?i)\.(xlsx|xls|xlsm|xlsb)$"))


def write_workbook_events(events: DataFrame, log: str, checkpoint: str):
    """Run the watcher stream into a log of workbook events until the input is drained."""
    return _write_log(workbook_events(events), log, checkpoint, "event_id", "path", "event_time")


def read_workbook_events(spark: SparkSession, log: str) -> DataFrame:
    """The distinct events of a log written by ``write_workbook_events``, ``watch_live`` or ``log_deletions``."""
    return spark.read.schema(LOGGED_EVENT_SCHEMA).parquet(f"{log}/batch=*").dropDuplicates(["event_id"])


def bursts(events: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Per path, distinct events closer than or exactly ``delay_seconds`` apart form one burst.

    ``released_at`` is the last event plus the delay: the moment the path has
    been quiet for the delay.  Events of one path and time are counted together
    before they are put in order, so a busy path sends few rows.
    """
    moments = events.groupBy("path", "event_time").agg(F.count("*").alias("n"))
    session = F.session_window(F.col("event_time").cast("timestamp"), f"{int(delay_seconds)} seconds")
    return (moments.groupBy("path", session.alias("s"))
            .agg(F.min("event_time").alias("burst_start"), F.max("event_time").alias("burst_end"),
                 F.sum("n").cast("bigint").alias("events"))
            .select("path", "burst_start", "burst_end",
                    (F.col("burst_end") + F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")).alias("released_at"),
                    "events"))


# ---------------------------------------------------------------- live release

RELEASE_SCHEMA = "path string, arrivals bigint"


def _release_after(delay_seconds: float):
    def step(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            (arrivals,) = state.get
            state.remove()
            yield pd.DataFrame({"path": [key[0]], "arrivals": [arrivals]})
            return
        arrivals = sum(map(len, rows)) + (state.get[0] if state.exists else 0)
        state.update((arrivals,))
        state.setTimeoutDuration(int(delay_seconds * 1000) + 1)

    return step


def watch_live(events: DataFrame, log: str, checkpoint: str, delay_seconds: float = 5,
               release: Callable[[DataFrame, int], None] | None = None, every: str = "1 second"):
    """Start a watch that releases each path after more than ``delay_seconds`` without another arrival.

    Two checkpointed queries run until they are stopped: one logs the workbook
    events under ``<log>/events``, the other keeps the waiting paths and writes
    each release (``path, arrivals``) under ``<log>/releases``, then hands it to
    ``release``.  Event times play no part, so no event is too old.  Started
    again with the same folders, it goes on with the paths that were waiting.
    Returns both queries.
    """
    ship_package(events.sparkSession)
    wanted = workbook_events(events)
    logged = (wanted.writeStream.foreachBatch(log_writer(f"{log}/events", "event_id", "path", "event_time"))
              .option("checkpointLocation", f"{checkpoint}/events").trigger(processingTime=every).start())
    released = wanted.select("path").groupBy("path").applyInPandasWithState(
        _release_after(delay_seconds), RELEASE_SCHEMA, "arrivals bigint", "append",
        GroupStateTimeout.ProcessingTimeTimeout)

    def hand_on(batch: DataFrame, batch_id: int) -> None:
        folder = f"{log}/releases/batch={batch_id:010d}"
        batch.write.mode("overwrite").parquet(folder)
        if release is not None:
            release(batch.sparkSession.read.schema(RELEASE_SCHEMA).parquet(folder), batch_id)

    waiting = (released.writeStream.outputMode("append").foreachBatch(hand_on)
               .option("checkpointLocation", f"{checkpoint}/waiting").trigger(processingTime=every).start())
    return logged, waiting


def live_releases(spark: SparkSession, log: str) -> DataFrame:
    """Per path released so far: distinct events, the latest event time and the number of releases."""
    releases = spark.read.schema(RELEASE_SCHEMA).parquet(f"{log}/releases/batch=*").groupBy("path").agg(
        F.count("*").alias("releases"))
    events = read_workbook_events(spark, f"{log}/events").groupBy("path").agg(
        F.count("*").alias("events"), F.max("event_time").alias("last_event"))
    return events.join(releases, "path").select("path", "events", "last_event", "releases")


def await_quiet(queries: tuple, timeout: float = 600) -> None:
    """Wait until all input so far has arrived and no path is waiting, then stop the watch.

    The query with the waiting paths checks for quiet ones in every trigger, also
    without new input, so it never counts as idle; its progress tells instead.
    """
    deadline = time.monotonic() + timeout
    logged, waiting = queries
    try:
        logged.processAllAvailable()
        last_known = waiting.lastProgress["batchId"] if waiting.lastProgress else -1
        while time.monotonic() < deadline:
            for query in queries:
                if query.exception() is not None:
                    raise query.exception()
            progress = waiting.lastProgress
            # A batch that began after all files were there and found none new; the one running then doesn't count.
            if (progress and progress["batchId"] > last_known + 1 and not progress["numInputRows"]
                    and not progress["stateOperators"][0]["numRowsTotal"]):
                return
            time.sleep(0.2)
        raise TimeoutError(f"paths were still waiting after {timeout} seconds")
    finally:
        for query in queries:
            query.stop()


# ---------------------------------------------------------------- distinct paths per day

def daily_distinct_paths(events: DataFrame, rsd: float = 0.02, exact_below: int = 150) -> DataFrame:
    """Distinct paths per calendar day of event time.

    One pass builds a HyperLogLog sketch per day (a fixed-size partial aggregate,
    so the shuffle does not grow with the events).  Days whose estimate is at
    most ``exact_below`` are recounted exactly over their distinct
    (day, path) pairs, so small counts carry no sketch error.
    """
    from ..functions.joins import broadcast_if_small

    dated = events.select(F.to_date("event_time").alias("day"), "path")
    approx = dated.groupBy("day").agg(F.approx_count_distinct("path", rsd).alias("approx"))
    quiet = approx.filter(F.col("approx") <= exact_below).select("day")
    exact = (dated.join(broadcast_if_small(quiet), "day", "left_semi")
             .groupBy("day", "path").agg(F.lit(1).alias("_one"))
             .groupBy("day").agg(F.count(F.lit(1)).alias("exact")))
    return (approx.join(exact, "day", "left")
            .select("day", F.coalesce("exact", "approx").cast("bigint").alias("paths")))
