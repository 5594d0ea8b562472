"""The versioned Parquet lake: table versions, the ledger and retention.

Layout: ``<lake>/<table>/v<version>/`` with a ``_SUCCESS`` marker; the current
version of a table is the one marked last, so readers see either the old or the
new version, never a partial one.  The ledger is such a table
under ``<lake>/_ledger``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def versions(spark: SparkSession, table_root: str) -> list[str]:
    """Complete versions (folders with ``_SUCCESS``) of a table, in the order in which they were completed."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    done = []
    for status in fs.listStatus(root):
        if status.isDirectory() and status.getPath().getName().startswith("v"):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                done.append((fs.getFileStatus(marker).getModificationTime(), status.getPath().getName(),
                             status.getPath().toString()))
    return [path for _completed, _name, path in sorted(done)]


def current_version(spark: SparkSession, table_root: str) -> str | None:
    found = versions(spark, table_root)
    return found[-1] if found else None


def replace_table(spark: SparkSession, df: DataFrame, lake: str, name: str,
                  version: str | None = None) -> str:
    """Publish ``df`` as a new version of ``<lake>/<name>`` and point the view ``name`` at it.

    The rows go to a new version folder; Spark's committer writes ``_SUCCESS``
    only after every task's output is in place.  The default version name is
    the time; what counts is which version was completed last.
    """
    version = version or datetime.utcnow().strftime("%Y%m%dT%H%M%S%f")
    path = f"{lake}/{name}/v{version}"
    df.write.mode("errorifexists").parquet(path)
    published = spark.read.parquet(current_version(spark, f"{lake}/{name}"))
    published.createOrReplaceTempView(name)
    return path


def read_current(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """The current version of a lake table."""
    path = current_version(spark, f"{lake}/{name}")
    if path is None:
        raise FileNotFoundError(f"no complete version of {name} under {lake}")
    return spark.read.parquet(path)


def retention_sweep(spark: SparkSession, ledger: DataFrame, lake: str, as_of, days: int = 30):
    """Expire ledger rows older than ``days`` before ``as_of``, whatever their status.

    Publishes the ledger without them as a new version and writes ``<lake>/_expired/v<as_of>-<run id>``: the expired rows
    with the table folders that lie under the lake root.  Source files are
    never touched, and folders named by the data are listed for removal rather
    than deleted here.  Returns ``(expired, kept)``.
    """
    expired, kept = ingest.retention_split(ledger.select(*ingest.LEDGER_COLUMNS), as_of, days)
    stamp = f"{ingest._ts(as_of):%Y%m%dT%H%M%S}-{ingest.new_run_id()}"
    # A path that steps up with '..' may leave the lake, so it is never listed.
    under_lake = F.col("parquet_path").startswith(lake.rstrip("/") + "/") & ~F.col("parquet_path").rlike(r"(^|/)\.\.(/|$)")
    expired.withColumn("remove_folder", F.when(under_lake, F.col("parquet_path"))).write.mode(
        "errorifexists").parquet(f"{lake}/_expired/v{stamp}")
    _, ledger_path = ingest.publish_ledger(spark, kept, lake, as_of)
    return spark.read.parquet(f"{lake}/_expired/v{stamp}").drop("remove_folder"), spark.read.parquet(ledger_path)


def stored_null_counts(tables: DataFrame, cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Null count of every column of freshly stored workbook tables.

    Computed from the staged cells and column types the tables were built from:
    text and number columns were filled (0 nulls); boolean and timestamp columns
    have a null in each kept row without a value in that column.
    """
    named = columns.filter(F.col("data_type").isNotNull())
    stored = tables.select("path", "table_name", "row_count")
    values = (cells.filter((F.col("sheet_row") >= 2) & (F.col("kind") != "error"))
              .groupBy("path", F.col("sheet_col").alias("col")).agg(F.count(F.lit(1)).alias("_n")))
    cols = named.join(stored, "path").join(values, ["path", "col"], "left")
    filled = F.col("data_type").isin("string", "bigint", "double")
    missing = F.when(filled, F.lit(0)).otherwise(F.col("row_count") - F.coalesce(F.col("_n"), F.lit(0)))
    return cols.select("path", "table_name", "column_name", "data_type", missing.cast("bigint").alias("missing"))


def snapshot(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Back up each table to ``<folder>/<name>`` and write a manifest beside them.

    The manifest holds ``table_name, ddl, row_count``; ddl lists 'name type'
    pairs in column order with Spark type names.  Row counts are taken while
    each table is written.
    """
    from pyspark.sql import Observation

    rows = []
    for name, df in tables.items():
        obs = Observation(f"backup_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{folder}/{name}")
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
        rows.append((name, ddl, int(obs.get["rows"])))
    manifest = spark.createDataFrame(rows, "table_name string, ddl string, row_count bigint")
    manifest.write.mode("errorifexists").parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")
