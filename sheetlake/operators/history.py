"""What happened to files around their loads: ledger, listing and watcher events put together over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import salted_join
from . import ingest


def last_event_before_load(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Each ledger row with the last event of its file up to the load.

    Columns: ``file_path, processed_at, event_id, event_type, event_time,
    quiet_seconds``; the last four are null for files without an earlier event.  Among events
    of the same time the one with the greatest id is last.  A file with very many events is no
    hot key: each task keeps only the latest event it has seen of a file.
    """
    loads = ledger.select("file_path", "processed_at")
    seen = events.filter("not is_directory").select(F.col("path").alias("file_path"), "event_time", "event_id", "event_type")
    last = (salted_join(seen, loads, "file_path").filter("event_time <= processed_at")
            .groupBy("file_path", "processed_at").agg(F.max(F.struct("event_time", "event_id", "event_type")).alias("last")))
    quiet = F.unix_micros(F.col("processed_at").cast("timestamp")) - F.unix_micros(F.col("last.event_time").cast("timestamp"))
    return loads.join(last, ["file_path", "processed_at"], "left").select(
        "file_path", "processed_at", "last.event_id", "last.event_type", "last.event_time", (quiet / 1e6).alias("quiet_seconds"))


def folder_totals(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """``folder, files, bytes, last_saved, workbooks, up_to_date`` of every folder, subfolders included.

    A file counts once in each folder above it.  Files are summed up per folder before they are
    handed to the folders above, so the top folders cost no more than the others.
    """
    state = ingest.listing_state(files, ledger).select("path", (F.col("change") == "unchanged").alias("current"))
    own = (files.select("path", "length", "modification_time").join(state, "path", "left")
           .groupBy(F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder"))
           .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"), F.max("modification_time").alias("last_saved"),
                F.count("current").alias("workbooks"), F.count_if("current").alias("up_to_date")))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return (own.withColumn("folder", F.explode(above)).filter("folder != ''").groupBy("folder")
            .agg(*[F.sum(c).alias(c) for c in ("files", "bytes")], F.max("last_saved").alias("last_saved"),
                 *[F.sum(c).alias(c) for c in ("workbooks", "up_to_date")]))


def _next_midnight(time: Column) -> Column:
    """The first midnight that is not before ``time``, as a date."""
    day = F.to_date(time)
    return F.when(time > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)


def daily_backlog(files: DataFrame, ledger: DataFrame, last_day: str) -> DataFrame:
    """``day, waiting, bytes, oldest``: workbook files saved but not loaded at the end of each day.

    A file waits from its modification time until the ledger's load of these very bytes.
    Days run from the first modification to ``last_day``.  Files that wait over the same days are
    summed up before they are spread over these days.
    """
    last = F.date_add(F.lit(last_day).cast("date"), 1)
    loaded = F.when(F.col("change") == "unchanged", F.col("old_processed_at"))
    spans = (ingest.listing_state(files, ledger).select("path", "length", loaded.alias("loaded_at"))
             .join(files.select("path", "modification_time"), "path")
             .select("length", "modification_time", _next_midnight(F.col("modification_time")).alias("begin"),
                     F.least(F.coalesce(F.date_sub(_next_midnight(F.col("loaded_at")), 1), last), last).alias("end")))
    totals = [F.min("oldest").alias("oldest"), F.sum("bytes").alias("bytes"), F.sum("waiting").alias("waiting")]
    waiting = (spans.filter("begin <= end").groupBy("begin", "end")
               .agg(F.min("modification_time").alias("oldest"), F.sum("length").alias("bytes"), F.count("*").alias("waiting"))
               .select(F.explode(F.sequence("begin", "end")).alias("midnight"), "oldest", "bytes", "waiting")
               .groupBy(F.date_sub("midnight", 1).alias("day")).agg(*totals))
    days = spans.agg(F.min(F.to_date("modification_time")).alias("first")).filter("first is not null").select(
        F.explode(F.sequence("first", F.date_sub(last, 1))).alias("day"))
    return days.join(waiting, "day", "left").select(
        "day", F.coalesce("waiting", F.lit(0)).alias("waiting"), F.coalesce("bytes", F.lit(0)).alias("bytes"), "oldest")
