"""Continuous ingest: workbooks arriving in the watched tree, or released by the debounce.

Each micro-batch runs the batch ingest (``operators.ingest.run``) on the files it
brings, starting from the newest ledger version of the previous batches, and
publishes the ledger after that batch's tables.  Ledger versions are tagged with
the batch id, so a replayed batch starts again from the same ledger and, finding
its files unchanged or its table folders complete, changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..functions.joins import semi_join_in_place
from ..operators import ingest
from ..sources.files import list_files

FILE_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"


def _ledger_versions(spark: SparkSession, lake: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{lake}/_ledger")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(name)
    return sorted(found)


def ledger_before(spark: SparkSession, lake: str, initial: DataFrame, batch_tag: str) -> DataFrame:
    """Newest complete ledger version written by a batch earlier than ``batch_tag``.

    Version names are ``v<as_of>-<batch>-<run id>`` with fixed-width parts, so
    name order is batch order, then run order.
    """
    earlier = [v for v in _ledger_versions(spark, lake) if v.split("-")[1] < batch_tag]
    if not earlier:
        return initial
    return spark.read.schema(ingest.LEDGER_SCHEMA).parquet(f"{lake}/_ledger/{earlier[-1]}")


def latest_ledger(spark: SparkSession, lake: str, initial: DataFrame) -> DataFrame:
    return ledger_before(spark, lake, initial, "~")


def batch_ingester(spark: SparkSession, lake: str, initial_ledger: DataFrame, listing: DataFrame, as_of):
    """``foreachBatch`` function: ingest the files of each micro-batch.

    ``listing`` is the watched tree (path and name are enough).  Tables are named
    once, from it and the initial ledger, so a file's table is called the same in
    whatever batch it arrives and whatever fails before it.
    """
    names = ingest.stage_names(spark, listing, initial_ledger, lake)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"b{batch_id:010d}"
        ledger = ledger_before(spark, lake, initial_ledger, tag)
        ingest.run(spark, batch, ledger, lake, as_of, batch=tag, names=names)

    return ingest_batch


def watch_files(spark: SparkSession, folder: str, lake: str, checkpoint: str, initial_ledger: DataFrame,
                listing: DataFrame, as_of, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest file rows (``path, modification_time, length, content``) arriving as Parquet under ``folder``.

    Runs until everything available is processed and returns the newest ledger.
    """
    reader = spark.readStream.schema(FILE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    query = (stream.writeStream.foreachBatch(batch_ingester(spark, lake, initial_ledger, listing, as_of))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return latest_ledger(spark, lake, initial_ledger)


def load_folder(spark: SparkSession, folder: str, lake: str, as_of=None) -> ingest.IngestRun:
    """Load the new and changed workbook files below ``folder``, given nothing but its path.

    The ledger is the lake's own latest one, empty at first, so a second call
    loads only what has changed since.
    """
    ledger = latest_ledger(spark, lake, spark.createDataFrame([], ingest.LEDGER_SCHEMA))
    listing = staged_listing(spark, folder, lake)
    return ingest.run(spark, listing, ledger, lake, as_of or datetime.now(), listing=listing)


def staged_listing(spark: SparkSession, folder: str, lake: str) -> DataFrame:
    """The files below ``folder`` at this moment, written once so that every later step sees the same."""
    path = f"{lake}/_staging/listing-{ingest.new_run_id()}"
    list_files(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


def ingest_released(spark: SparkSession, lake: str, ledger: DataFrame, files: DataFrame, released: DataFrame,
                    as_of) -> DataFrame:
    """Ingest every released workbook path and return the new ledger.

    Paths that are not in ``files`` (gone, directories) are ignored; lock files
    and other non-workbooks are left out by the ingest itself.  Only paths are
    compared: the chosen ones are broadcast to the files, whose bytes stay where
    they are read.
    """
    chosen = semi_join_in_place(files, files.select("path").join(released.select("path").distinct(), "path", "left_semi"),
                                "path")
    return ingest.run(spark, chosen, ledger, lake, as_of, listing=files.select("path")).ledger
