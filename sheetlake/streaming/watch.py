"""Watching a folder tree of workbooks that people work in.

Each look at the folder is compared with what earlier looks have dealt with: a file
counts as new whenever its time or size has changed, so one that is saved again
is loaded again.  A file is loaded only once it has stayed the same for a few
seconds, which keeps half-saved files out.  Tables are written first, then the ledger, then the
list of files dealt with; after a stop at any point the next watch goes on
without loading a finished file again.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..sources.files import path_exists, workbooks
from .ingest import latest_ledger, staged_listing

QUIET_SECONDS = 5.0
POLL_SECONDS = 1.0
STATE = ["path", "modification_time", "length"]


def watch_folder(spark: SparkSession, folder: str, lake: str, go_on: Callable[[ingest.IngestRun | None, int], bool],
                 as_of: datetime | str | None = None, quiet_seconds: float = QUIET_SECONDS,
                 poll_seconds: float = POLL_SECONDS) -> DataFrame:
    """Load workbook files below ``folder`` as they arrive or are saved again; returns the last ledger.

    After each look ``go_on`` gets the run that loaded files, if any, and the number of
    workbook files that still wait; the watch ends when it returns false.  How long a file has
    been unchanged is measured between looks, so clocks of other machines don't matter.
    """
    handled, waiting = f"{lake}/_watched", None
    nothing = spark.createDataFrame([], ingest.LEDGER_SCHEMA)
    while True:
        listing = staged_listing(spark, folder, lake)
        now = time.time()
        open_files = workbooks(listing).select(*STATE)
        if path_exists(spark, handled):
            open_files = open_files.join(spark.read.parquet(handled), STATE, "left_anti")
        since = F.lit(now)
        if waiting is not None:
            open_files = open_files.join(waiting, STATE, "left")
            since = F.coalesce("since", since)
        path = f"{lake}/_staging/waiting-{ingest.new_run_id()}"
        open_files.select(*STATE, since.alias("since")).write.parquet(path)
        waiting = spark.read.parquet(path)
        quiet = F.col("since") < now - quiet_seconds
        ready, run = waiting.filter(quiet).select(*STATE), None
        if not ready.isEmpty():
            ledger = latest_ledger(spark, lake, nothing)
            run = ingest.run(spark, ready, ledger, lake, as_of or datetime.now(), listing=listing)
            ready.write.mode("append").parquet(handled)
        if not go_on(run, waiting.filter(~quiet).count()):
            return latest_ledger(spark, lake, nothing)
        time.sleep(poll_seconds)
