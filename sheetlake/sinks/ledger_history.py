"""The ingest ledger as a log of changes.

Each run adds only the ledger rows that it changed, as one new folder under
``<history>/changes``; earlier ones are never rewritten, so the cost of a run follows its own
files.  The ledger of any moment is put together from the changes up to then.
Compaction copies all changes so far into one folder under ``<history>/compacted``,
which readers then use in their place.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ingest import LEDGER_COLUMNS, LEDGER_SCHEMA
from .lake import versions

CHANGE_SCHEMA = f"{LEDGER_SCHEMA}, valid_from timestamp_ntz"


def _number(folder: str) -> int:
    """The number in a folder name ``v<number>-<run id>``."""
    return int(folder.rsplit("/", 1)[-1][1:].split("-")[0])


def _last(folders: list[str]) -> int:
    return max(map(_number, folders), default=0)


def add_changes(rows: DataFrame, history: str, valid_from: datetime | None) -> None:
    """Add ledger rows that hold from ``valid_from`` on; None for those that were there before the history began."""
    spark = rows.sparkSession
    number = max(_last(versions(spark, f"{history}/changes")), _last(versions(spark, f"{history}/compacted"))) + 1
    stamped = rows.select(*LEDGER_COLUMNS, F.lit(valid_from).cast("timestamp_ntz").alias("valid_from"))
    stamped.write.parquet(f"{history}/changes/v{number:08d}-{uuid.uuid4().hex[:8]}")


def add_run(ledger: DataFrame, details: DataFrame, history: str, as_of: datetime) -> None:
    """Add what one ingest run changed: the new ledger rows of all files that it loaded or failed to load."""
    touched = details.filter("outcome != 'skipped'").select(F.col("path").alias("file_path"))
    add_changes(ledger.join(touched, "file_path", "left_semi"), history, as_of)


def read_changes(spark: SparkSession, history: str) -> DataFrame:
    """All ledger rows ever added, with ``valid_from``; a run that was added twice counts once."""
    compacted = sorted(versions(spark, f"{history}/compacted"), key=_number)[-1:]
    later = [v for v in versions(spark, f"{history}/changes") if _number(v) > _last(compacted)]
    if not compacted + later:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return spark.read.schema(CHANGE_SCHEMA).parquet(*compacted, *later).dropDuplicates(["file_path", "valid_from"])


def compact(spark: SparkSession, history: str) -> None:
    """Copy all changes so far into one folder; what the history restores stays the same."""
    covered = _last(versions(spark, f"{history}/changes"))
    if covered > _last(versions(spark, f"{history}/compacted")):
        read_changes(spark, history).write.parquet(f"{history}/compacted/v{covered:08d}-{uuid.uuid4().hex[:8]}")


def ledger_at(spark: SparkSession, history: str, moment: datetime) -> DataFrame:
    """The whole ledger as it was at ``moment``, changes of that very moment included."""
    known = read_changes(spark, history).filter(F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment).cast("timestamp_ntz")))
    # Structs are compared field by field, and null comes first.
    latest = known.groupBy("file_path").agg(F.max(F.struct("valid_from", *LEDGER_COLUMNS[1:])).alias("row"))
    return latest.select("file_path", *[F.col(f"row.{c}").alias(c) for c in LEDGER_COLUMNS[1:]])


def ledger_versions(spark: SparkSession, history: str) -> DataFrame:
    """Every version of every ledger row with the time in which it held (``valid_to`` excluded)."""
    by_file = Window.partitionBy("file_path").orderBy(F.col("valid_from").asc_nulls_first())
    return read_changes(spark, history).select(
        "file_path", F.row_number().over(by_file).alias("version"), "valid_from",
        F.lead("valid_from").over(by_file).alias("valid_to"), "file_hash", "row_count",
        F.coalesce(F.col("status") == "success", F.lit(False)).alias("loaded"))
