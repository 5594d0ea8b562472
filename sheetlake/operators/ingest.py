"""Incremental workbook ingest against a ledger of earlier runs.

One run, as a Spark plan:

1. list workbook files and hash their bytes where they are read (the bytes are
   never shuffled for this);
2. label each file new, changed, retry or unchanged against the ledger;
3. fail oversized, unsupported and empty files without decoding them;
4. decode only the remaining files, in parallel, and stage the cells;
5. infer types, clean names, drop empty rows and columns, name tables;
6. write each loaded workbook as its own lake table version, marked complete
   with ``_SUCCESS`` only once written;
7. write the new ledger last, as a new version.

A file that fails never stops the run; it gets an ``error:`` ledger row and keeps
the table of its last good load.  Re-running with the same inputs and ``as_of``
writes the same table folders (finished ones are left alone), so a run that
stopped part-way resumes to the same end state.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import names as N
from ..functions.joins import semi_join_in_place
from ..sources import workbooks as wb
from ..sources.files import qualified, with_content, workbooks
from . import sheets

# Files larger than this are not read (bytes).
SIZE_LIMIT = 100 * 1024 * 1024

LEDGER_SCHEMA = ("file_path string, file_name string, file_hash string, table_name string, "
                 "parquet_path string, processed_at timestamp_ntz, row_count bigint, column_count bigint, "
                 "file_size_bytes bigint, status string")
LEDGER_COLUMNS = [c.split()[0] for c in LEDGER_SCHEMA.split(", ")]

# Failure classes in the order they are checked; the first that applies wins.
FAILURE_ORDER = ("too_large", "unsupported", "empty_file", "unreadable", "no_name", "empty_after_cleaning")


def listing_state(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Workbook files with their MD5 and change label against the ledger.

    Columns: path, file_name, length, file_hash, change ('new', 'changed',
    'retry', 'unchanged') and the old ledger values prefixed ``old_``.
    """
    listed = workbooks(files).select("path", "file_name", "length", F.md5("content").alias("file_hash"))
    old = ledger.select(*[F.col(c).alias(f"old_{c}") for c in LEDGER_COLUMNS], F.lit(True).alias("_known"))
    joined = listed.join(old, listed.path == old.old_file_path, "left")
    change = (F.when(F.col("_known").isNull(), "new")
              .when(F.coalesce(F.col("old_status"), F.lit("")) != "success", "retry")
              .when(F.col("old_file_hash") == F.col("file_hash"), "unchanged")
              .otherwise("changed"))
    return joined.withColumn("change", change).drop("_known", "old_file_path")


def precheck(size_limit: int = SIZE_LIMIT) -> Column:
    """Failure class known before decoding: too_large, unsupported, empty_file or null."""
    ext = N.extension(F.col("file_name"))
    return (F.when(F.col("length") > size_limit, "too_large")
            .when(ext.isin(*N.UNSUPPORTED_EXTENSIONS), "unsupported")
            .when(F.col("length") == 0, "empty_file"))


def table_names(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """One lake table name per workbook file of ``listing`` (path, file_name), resolving clashes.

    The base name is derived from the file name.  When success rows of the
    ledger hold that exact name, the smallest such path keeps it; otherwise the
    smallest listed path sharing it.  Every other file gets the base name plus
    '_' and 8 hex characters of its path's MD5.  Names depend on the whole
    listing, so a run over part of a tree passes the whole tree's listing.
    """
    named = listing.select("path", N.base_table_name(F.col("file_name")).alias("base"))
    owners = (ledger.filter(F.col("status") == "success")
              .groupBy(F.col("table_name").alias("base")).agg(F.min("file_path").alias("_ledger_owner")))
    listed_min = named.filter(F.col("base").isNotNull()).groupBy("base").agg(F.min("path").alias("_listed_owner"))
    owner = F.coalesce(F.col("_ledger_owner"), F.col("_listed_owner"))
    return (named.join(owners, "base", "left").join(listed_min, "base", "left")
            .select("path", F.when(F.col("base").isNull(), F.lit(None).cast("string"))
                    .when(F.col("path") == owner, F.col("base"))
                    .otherwise(F.concat(F.col("base"), F.lit("_"), N.path_suffix(F.col("path"))))
                    .alias("table_name")))


def stage_names(spark: SparkSession, listing: DataFrame, ledger: DataFrame, lake: str) -> DataFrame:
    """Table names of a whole tree, written once so that later runs over parts of it agree."""
    path = f"{lake}/_staging/names-{new_run_id()}"
    table_names(workbooks(listing).select("path", "file_name"), ledger).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@dataclass
class IngestRun:
    """What one run produced; all members are DataFrames over written data."""

    ledger: DataFrame      # the new ledger, read back from its published version
    details: DataFrame     # path, outcome ('processed', 'error', 'skipped'), reason, message, table_name
    summary: DataFrame     # one row: files, processed, errors, skipped, status
    shapes: DataFrame      # path, row_count, column_count, columns, types of decoded workbooks
    cells: DataFrame       # the staged cells of decoded workbooks
    columns: DataFrame     # path, col, header, data_type, column_name of decoded workbooks
    tables: DataFrame      # path, table_name, parquet_path, row_count, column_count of stored tables
    ledger_path: str


def _ts(as_of) -> datetime:
    return as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of))


def _tag(as_of: datetime, batch: str | None) -> str:
    return f"{as_of:%Y%m%dT%H%M%S}-{batch or 'all'}"


def new_run_id() -> str:
    """A sortable id that keeps the folders of one run apart from any other run's."""
    return f"{time.time_ns():020d}"


def plan(spark: SparkSession, files: DataFrame, ledger: DataFrame, lake: str, as_of,
         size_limit: int = SIZE_LIMIT, listing: DataFrame | None = None, batch: str | None = None,
         run_id: str | None = None, names: DataFrame | None = None) -> dict:
    """Decode and shape what needs loading; stage cells under ``lake``; write no table yet.

    ``listing`` is the whole tree used to name tables (default ``files``), unless
    ``names`` (``path, table_name``) gives them.  Returns a dict of DataFrames: ``state`` (every workbook file with change,
    precheck, table_name), ``shapes``, ``status`` (decode outcome), ``cells``.
    """
    as_of = _ts(as_of)
    tag = f"{_tag(as_of, batch)}-{run_id or new_run_id()}"
    hashed = files if "content" in files.columns else with_content(files, size_limit)
    state = listing_state(hashed, ledger).withColumn("precheck", precheck(size_limit))
    if names is None:
        names = table_names(workbooks(files if listing is None else listing).select("path", "file_name"), ledger)
    # The state is narrow (no file bytes) and is written once: every file's
    # bytes are read once to hash them, and again only if they need decoding.
    state.join(names, "path", "left").write.mode("errorifexists").parquet(
        f"{lake}/_staging/state-{tag}")
    state = spark.read.parquet(f"{lake}/_staging/state-{tag}")
    stage = f"{lake}/_staging/cells-{tag}"
    to_decode = state.filter((F.col("change") != "unchanged") & F.col("precheck").isNull()).select("path")
    decode_input = semi_join_in_place(files, to_decode, "path")
    # Staging cuts the lineage: files are decoded once, and a lost executor
    # re-reads staged cells instead of decoding again.
    wb.decode(decode_input).write.mode("errorifexists").parquet(stage)
    decoded = spark.read.parquet(stage)
    cells = wb.cells_of(decoded)
    status = wb.status_of(decoded)
    readable = status.filter(F.col("error").isNull()).select("path")
    # One row per workbook column: small, and used by shapes, table writes and
    # profiles, so it is computed once.
    sheets.column_names(sheets.column_types(cells)).write.mode("errorifexists").parquet(
        f"{lake}/_staging/columns-{tag}")
    named = spark.read.parquet(f"{lake}/_staging/columns-{tag}")
    shapes = sheets.shapes(readable, cells, named)
    return {"state": state, "shapes": shapes, "status": status, "cells": cells, "named": named, "tag": tag}


def outcomes(planned: dict) -> DataFrame:
    """Outcome of every workbook file: skipped, processed or error with its reason class."""
    s = planned["state"].join(planned["status"], "path", "left").join(planned["shapes"], "path", "left")
    reason = (F.when(F.col("precheck").isNotNull(), F.col("precheck"))
              .when(F.col("error").isNotNull(), "unreadable")
              .when(F.col("table_name").isNull(), "no_name")
              .when((F.col("row_count") == 0) | (F.col("column_count") == 0), "empty_after_cleaning"))
    message = (F.when(F.col("precheck") == "too_large", F.format_string("file exceeds %d bytes", F.col("length")))
               .when(F.col("precheck") == "unsupported", F.lit("no decoder for this workbook format"))
               .when(F.col("precheck") == "empty_file", F.lit("file has no bytes"))
               .when(F.col("error").isNotNull(), F.col("error"))
               .when(F.col("table_name").isNull(), F.lit("file name gives no table name"))
               .otherwise(F.lit("no data after cleaning")))
    outcome = (F.when(F.col("change") == "unchanged", "skipped")
               .when(reason.isNotNull(), "error").otherwise("processed"))
    return (s.withColumn("outcome", outcome)
            .withColumn("reason", F.when(F.col("outcome") == "error", reason))
            .withColumn("message", F.when(F.col("outcome") == "error", F.concat(F.col("reason"), F.lit(": "), message))))


def table_folder(lake: str, table: Column, file_hash: Column, as_of: datetime) -> Column:
    """``<lake>/<table>/v<as_of>-<hash>``: the version folder of one load."""
    return F.concat(F.lit(f"{lake}/"), table, F.lit(f"/v{as_of:%Y%m%dT%H%M%S}-"), F.substring(file_hash, 1, 12))


def store_tables(planned: dict, details: DataFrame, lake: str, as_of) -> DataFrame:
    """Write every processed workbook's table; returns path, table_name, parquet_path, counts."""
    as_of = _ts(as_of)
    # The session's default file system becomes part of the path, as Python tasks don't know it.
    lake = qualified(planned["cells"].sparkSession, lake)
    targets = (details.filter(F.col("outcome") == "processed")
               .select("path", "table_name", table_folder(lake, F.col("table_name"), F.col("file_hash"), as_of)
                       .alias("parquet_path")))
    typed = sheets.typed_cells(planned["cells"], planned["named"], targets.select("path", "parquet_path"))
    run_id = planned["tag"].rsplit("-", 1)[-1]
    # Parts are written (and staged) first; tables are marked complete after.
    parts_path = f"{lake}/_staging/parts-{planned['tag']}-{new_run_id()}"
    sheets.write_tables(typed, run_id).write.mode("errorifexists").parquet(parts_path)
    written = sheets.mark_complete(lake_read(planned, parts_path))
    return written.join(targets.select("path", "table_name"), "path")


def lake_read(planned: dict, path: str) -> DataFrame:
    return planned["cells"].sparkSession.read.parquet(path)


def new_ledger(ledger: DataFrame, details: DataFrame, tables: DataFrame, as_of) -> DataFrame:
    """Old ledger rows of untouched paths, plus one fresh row per processed or failed file."""
    as_of = _ts(as_of)
    stamp = F.lit(as_of).cast("timestamp_ntz")
    done = details.filter(F.col("outcome") != "skipped").join(
        tables.select("path", F.col("parquet_path").alias("_stored")), "path", "left")
    ok = F.col("outcome") == "processed"
    rows = done.select(
        F.col("path").alias("file_path"),
        F.col("file_name"),
        F.when(ok, F.col("file_hash")).otherwise(F.lit("")).alias("file_hash"),
        F.when(ok, F.col("table_name")).otherwise(F.col("old_table_name")).alias("table_name"),
        F.when(ok, F.col("_stored")).otherwise(F.col("old_parquet_path")).alias("parquet_path"),
        stamp.alias("processed_at"),
        F.when(ok, F.col("row_count")).otherwise(F.col("old_row_count")).alias("row_count"),
        F.when(ok, F.col("column_count")).otherwise(F.col("old_column_count")).alias("column_count"),
        F.when(ok, F.col("length")).otherwise(F.col("old_file_size_bytes")).alias("file_size_bytes"),
        F.when(ok, F.lit("success")).otherwise(F.concat(F.lit("error: "), F.col("message"))).alias("status"))
    kept = ledger.join(rows.select(F.col("file_path")), "file_path", "left_anti")
    return kept.select(*LEDGER_COLUMNS).unionByName(rows.select(*LEDGER_COLUMNS))


def summarize(details: DataFrame) -> DataFrame:
    """One row: files, processed, errors, skipped, status ('no_files' or 'completed')."""
    agg = details.agg(F.count(F.lit(1)).alias("files"),
                      F.count_if(F.col("outcome") == "processed").alias("processed"),
                      F.count_if(F.col("outcome") == "error").alias("errors"),
                      F.count_if(F.col("outcome") == "skipped").alias("skipped"))
    return agg.withColumn("status", F.when(F.col("files") == 0, "no_files").otherwise("completed"))


def publish_ledger(spark: SparkSession, ledger: DataFrame, lake: str, as_of,
                   batch: str | None = None, run_id: str | None = None) -> tuple[DataFrame, str]:
    """Write the ledger as a new version folder under ``<lake>/_ledger`` and read it back.

    Version folders are named ``v<as_of>-<batch>-<run id>``; the newest complete
    one (with ``_SUCCESS``) is the current ledger.
    """
    as_of = _ts(as_of)
    path = f"{lake}/_ledger/v{_tag(as_of, batch)}-{run_id or new_run_id()}"
    ledger.select(*LEDGER_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path), path


def run(spark: SparkSession, files: DataFrame, ledger: DataFrame, lake: str, as_of,
        size_limit: int = SIZE_LIMIT, listing: DataFrame | None = None, batch: str | None = None,
        names: DataFrame | None = None) -> IngestRun:
    """Load every new, changed or previously failed workbook and publish the new ledger.

    ``files``: ``path, modification_time, length, content`` (a ``binaryFile``
    listing) of the files to consider; without ``content`` they are read from
    their paths when needed; ``listing``: the whole tree for table
    naming (default ``files``); ``ledger``: the current ledger; ``lake``: the
    lake root folder; ``batch``: a tag that keeps the staging and ledger
    folders of one micro-batch apart from the others of the same ``as_of``;
    ``names``: table names fixed beforehand (``stage_names``).
    """
    as_of = _ts(as_of)
    ledger = ledger.select(*LEDGER_COLUMNS)
    run_id = new_run_id()
    planned = plan(spark, files, ledger, lake, as_of, size_limit, listing, batch, run_id, names)
    details = outcomes(planned)
    tag = planned["tag"]
    detail_path = f"{lake}/_staging/outcomes-{tag}"
    details.drop("columns", "types").write.mode("errorifexists").parquet(detail_path)
    details = spark.read.parquet(detail_path)
    tables_path = f"{lake}/_staging/tables-{tag}"
    store_tables(planned, details, lake, as_of).write.mode("errorifexists").parquet(tables_path)
    tables = spark.read.parquet(tables_path)
    published, ledger_path = publish_ledger(spark, new_ledger(ledger, details, tables, as_of), lake, as_of,
                                            batch, run_id)
    return IngestRun(ledger=published, details=details, summary=summarize(details),
                     shapes=planned["shapes"], cells=planned["cells"], columns=planned["named"], tables=tables,
                     ledger_path=ledger_path)


def pending(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Workbook files a run would not skip."""
    return listing_state(files, ledger.select(*LEDGER_COLUMNS)).filter(F.col("change") != "unchanged")


def status_report(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row: pending_files, tables, latest_table, last_processed_at.

    Each figure is its own aggregate, combined as scalar subqueries.
    """
    success = ledger.filter(F.col("status") == "success")
    latest = (success.orderBy(F.col("processed_at").desc_nulls_last(), F.col("file_path").asc())
              .limit(1).select("table_name"))
    one = ledger.sparkSession.range(1)
    return one.select(
        pending(files, ledger).agg(F.count(F.lit(1))).scalar().alias("pending_files"),
        success.agg(F.count(F.lit(1))).scalar().alias("tables"),
        latest.scalar().alias("latest_table"),
        ledger.agg(F.max("processed_at")).scalar().alias("last_processed_at"))


def ingested_tables(ledger: DataFrame) -> DataFrame:
    """Success rows of the ledger, newest first, ties by path."""
    return (ledger.filter(F.col("status") == "success")
            .select("file_path", "file_name", "table_name", "processed_at", "row_count", "column_count")
            .orderBy(F.col("processed_at").desc_nulls_last(), F.col("file_path")))


def retention_split(ledger: DataFrame, as_of, days: int = 30) -> tuple[DataFrame, DataFrame]:
    """(expired, kept): rows with processed_at before ``as_of - days``, whatever their status."""
    cutoff = F.lit(_ts(as_of)).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(days)} DAYS")
    expired = F.coalesce(F.col("processed_at") < cutoff, F.lit(False))
    return ledger.filter(expired), ledger.filter(~expired)


def duplicate_files(files: DataFrame) -> DataFrame:
    """Workbook files whose bytes equal another listed workbook's.

    One row per such file: path, file_hash, copies (files sharing the bytes)
    and first_path (the smallest of those paths, the one to keep).  Copies are
    counted with a partial aggregate per hash and joined back, so even a hash
    shared by a third of the tree is never gathered in one task.
    """
    hashed = workbooks(files).select("path", F.md5("content").alias("file_hash"))
    groups = (hashed.groupBy("file_hash")
              .agg(F.count(F.lit(1)).alias("copies"), F.min("path").alias("first_path"))
              .filter(F.col("copies") > 1))
    return hashed.join(groups, "file_hash").select("path", "file_hash", "copies", "first_path")


def orphaned_tables(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Success rows of the ledger whose source file is no longer in the tree."""
    listed = files.select(F.col("path").alias("file_path"))
    return (ledger.filter(F.col("status") == "success")
            .join(listed, "file_path", "left_anti")
            .select("file_path", "table_name", "parquet_path", "processed_at"))


def daily_volume(ledger: DataFrame) -> DataFrame:
    """Per day of processed_at: loads, failures, rows and bytes of successful loads."""
    ok = F.col("status") == "success"
    return (ledger.groupBy(F.to_date("processed_at").alias("day"))
            .agg(F.count_if(ok).alias("loaded"), F.count_if(~ok).alias("failed"),
                 F.sum(F.when(ok, F.col("row_count"))).cast("bigint").alias("rows"),
                 F.sum(F.when(ok, F.col("file_size_bytes"))).cast("bigint").alias("bytes"))
            .orderBy("day"))
