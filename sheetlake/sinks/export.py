"""Exports of a table to Parquet, CSV, JSON lines and workbooks.

All writers are distributed: each task writes its own part, and nothing passes
through the driver.  NaN is written as null in the text formats.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..functions.joins import broadcast_if_small
from ..session import python_task_count, ship_package

# Data rows a worksheet can hold below its header row.
SHEET_ROW_LIMIT = 1_048_575

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def export_name(table: str, as_of: datetime, suffix: str) -> str:
    """``<table>_<YYYYmmdd_HHMMSS>.<suffix>``."""
    return f"{table}_{as_of:%Y%m%d_%H%M%S}.{suffix}"


def to_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def to_csv(df: DataFrame, path: str) -> bool:
    """CSV with a header, values quoted when needed, quotes doubled, spaces kept.

    Null and NaN become empty fields.  An empty input writes nothing; returns
    whether anything was written.
    """
    if df.isEmpty():
        return False
    nan_to_null(df).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return True


# Reading maps unquoted empty fields to this marker and then to null, while a
# quoted empty field ("") stays an empty string.
_READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export back: empty fields are null, quoted empty fields are ''."""
    return (spark.read.options(**CSV_OPTIONS).option("nullValue", _READ_NULL_MARKER)
            .option("multiLine", "true").schema(schema).csv(path))


def to_json(df: DataFrame, path: str) -> str:
    """One JSON object per row carrying every column, nulls (and NaN) as null."""
    nan_to_null(df).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def _parts(df: DataFrame, key: str, limit: int, buckets: int) -> DataFrame:
    """Distinct rows with ``part`` (1-based within ``key``) and ``_copies`` in that part.

    Identical rows are first collapsed into one row with a copy count (a partial
    aggregate, so even a third of the table in copies of one row is one row per
    map task).  Distinct rows are spread over ``buckets`` by a hash of their
    values; a small table of per-(key, bucket) totals gives each bucket its
    offset, and a running sum inside each bucket gives every distinct row the
    range of positions its copies take.  A range that crosses a sheet boundary
    is split across the parts it touches.  Everything is a deterministic
    function of the data, so a recomputed task gets the same numbers.
    """
    columns = df.columns
    distinct = df.groupBy(*[F.col(c) for c in columns]).agg(F.count(F.lit(1)).alias("_c"))
    bucketed = distinct.withColumn("_b", F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)))
    totals = bucketed.groupBy(key, "_b").agg(F.sum("_c").alias("_bn"))
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bn").over(
        Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_bn")
    # offsets holds at most (distinct keys x buckets) rows; broadcast only under the row bound.
    t, o = bucketed.alias("t"), broadcast_if_small(offsets).alias("o")
    joined = t.join(o, F.col(f"t.{key}").eqNullSafe(F.col(f"o.{key}")) & (F.col("t._b") == F.col("o._b")))
    running = Window.partitionBy(f"t.{key}", "t._b").orderBy(*[F.col(f"t.{c}").asc_nulls_first() for c in columns])
    ranged = (joined.select("t.*", "o._off")
              .withColumn("_end", F.col("_off") + F.sum("_c").over(running.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_start", F.col("_end") - F.col("_c")))
    first, last = F.floor(F.col("_start") / limit), F.floor((F.col("_end") - 1) / limit)
    split = ranged.withColumn("_p", F.explode(F.sequence(first, last)))
    lo = F.greatest(F.col("_start"), F.col("_p") * limit)
    hi = F.least(F.col("_end"), (F.col("_p") + 1) * limit)
    return split.select(*columns, (F.col("_p") + 1).cast("int").alias("part"), (hi - lo).alias("_copies"))


def to_workbooks(df: DataFrame, key: str, folder: str, limit: int = SHEET_ROW_LIMIT,
                 buckets: int = 64) -> DataFrame:
    """Write ``df`` as one-sheet workbooks split by ``key`` and by the sheet row limit.

    Returns the manifest: ``key, part (1-based), data_rows, file``.  Each
    workbook holds at most ``limit`` rows (repeated rows included), so a task
    never holds more than one sheet's worth however large a group is.
    """
    ship_package(df.sparkSession)
    columns = df.columns
    parts = _parts(df, key, limit, buckets)
    manifest_schema = f"`{key}` {df.schema[key].dataType.simpleString()}, part int, data_rows bigint, file string"

    def write_group(pdf):
        import hashlib
        import uuid

        import pandas as pd

        from sheetlake.functions.xlsx import write_sheet
        from sheetlake.operators.sheets import _local_or_uri

        value = pdf[key].iat[0]
        part = int(pdf["part"].iat[0])
        tag = "null" if pd.isna(value) else hashlib.md5(str(value).encode("utf-8")).hexdigest()[:12]
        fs, base = _local_or_uri(folder)
        fs.create_dir(base, recursive=True)
        target = f"{base}/{key}-{tag}-part{part:05d}.xlsx"
        values = pdf[columns].astype(object).where(pdf[columns].notna(), None)
        copies = pdf["_copies"].tolist()

        def rows():
            for row, n in zip(values.itertuples(index=False, name=None), copies):
                plain = [_plain(v) for v in row]
                for _ in range(int(n)):
                    yield plain

        import io

        buffer = io.BytesIO()
        n = write_sheet(buffer, columns, rows())
        # Two attempts of one task never write to the same file.
        unfinished = f"{target}.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(unfinished) as raw:
            raw.write(buffer.getvalue())
        fs.move(unfinished, target)
        return pd.DataFrame([{key: value, "part": part, "data_rows": n, "file": f"{folder}/{target.rsplit('/', 1)[-1]}"}])

    spread = parts.repartition(python_task_count(df.sparkSession), key, "part")
    return spread.groupBy(key, "part").applyInPandas(write_group, manifest_schema)


def _plain(value):
    """Python value for the sheet writer (pandas timestamps to datetime)."""
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value
