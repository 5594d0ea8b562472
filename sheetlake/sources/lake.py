"""A lake folder of ``<table>.parquet`` entries: file catalog and registration.

Only the folder's top-level entries count; sub-folders' contents are not tables
of this folder.  File sizes and times come from the file system listing, which
is metadata the driver already holds when Spark plans a read.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import quote


# A URI's scheme and authority ("file:", "hdfs://host:port"), removed so that
# paths from the listing and from file metadata compare as plain paths.
_SCHEME_RE = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _strip_scheme(path: str) -> str:
    import re

    return re.sub(_SCHEME_RE, "", path)


def _entries(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, list(fs.listStatus(path)) if fs.exists(path) else []


def _size(fs, status) -> int:
    if not status.isDirectory():
        return int(status.getLen())
    return int(fs.getContentSummary(status.getPath()).getLength())


def file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """``filename, file_size, file_last_modified`` of every top-level '*.parquet' entry.

    An entry may be a single file or a folder written by Spark (size is then the
    total of its files).  Times are the file system's, in UTC.
    """
    fs, entries = _entries(spark, folder)
    rows = []
    for status in entries:
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            stamp = datetime.fromtimestamp(status.getModificationTime() / 1000, tz=timezone.utc).replace(tzinfo=None)
            rows.append((name, _size(fs, status), stamp))
    return spark.createDataFrame(rows, "filename string, file_size bigint, file_last_modified timestamp_ntz")


def load_all(spark: SparkSession, folder: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Register every readable top-level '*.parquet' entry as a view named after it (lower case).

    Returns ``(loaded, skipped)``: a DataFrame of ``table_name, row_count`` and
    the list of ``(entry, reason)`` that could not be read.  Row counts of all
    entries come from one job over the files' metadata column (no data column
    is read), so a folder of thousands of tables is one scan, not one plan
    branch per table.
    """
    _fs, entries = _entries(spark, folder)
    names, skipped = {}, []
    for status in entries:
        name = status.getPath().getName()
        if not name.endswith(".parquet"):
            continue
        table = name[: -len(".parquet")].lower()
        entry_path = f"{folder.rstrip('/')}/{name}"
        try:
            spark.read.parquet(entry_path).createOrReplaceTempView(quote(table))
        except Exception as exc:  # an unreadable entry is reported, not fatal
            skipped.append((name, type(exc).__name__))
            continue
        names[entry_path] = table
    if not names:
        return spark.createDataFrame([], "table_name string, row_count bigint"), skipped
    parent = entries[0].getPath().getParent().toUri().getPath().rstrip("/") + "/"
    tables = spark.createDataFrame([(path.rsplit("/", 1)[-1], t) for path, t in names.items()],
                                   "entry string, table_name string")
    # A file's entry is the first path component below the folder: the file
    # itself for a single-file table, or the table's folder.  Paths in the
    # metadata column are URL-encoded.
    file_path = F.regexp_replace(F.url_decode(F.col("_metadata.file_path")), _SCHEME_RE, "")
    entry = F.split(F.substring(file_path, len(parent) + 1, 1 << 30), "/")[0]

    def counted(paths: list[str]) -> DataFrame:
        return (spark.read.parquet(*paths).select(entry.alias("entry")).groupBy("entry")
                .agg(F.count(F.lit(1)).alias("row_count")))

    try:
        rows = counted(list(names)).collect()  # one row per table
    except Exception:  # some part is damaged: count table by table to find out which tables to skip
        rows = []
        for path, table in names.items():
            try:
                rows += counted([path]).collect()
            except Exception as exc:
                skipped.append((path.rsplit("/", 1)[-1], type(exc).__name__))
                spark.catalog.dropTempView(table)
        damaged = [name for name, _reason in skipped]
        tables = tables.filter(~F.col("entry").isin(damaged))
    counts = spark.createDataFrame(rows, "entry string, row_count bigint")
    loaded = (tables.join(counts, "entry", "left")
              .select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
    return loaded, skipped
