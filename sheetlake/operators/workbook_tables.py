"""Tables from many workbooks at once, straight from their decoded cells.

``named`` is the column table of ``sheets.column_names``: one row per column of each workbook.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from ..sources.files import qualified
from . import sheets
from .ingest import new_run_id


def totals_by_text(cells: DataFrame, named: DataFrame, group: str, measure: str, missing: str) -> DataFrame:
    """``group, total, row_count, workbooks`` over all workbooks that have both columns, wherever they lie.

    Columns are found by their clean name, ignoring case.  A row counts if it
    holds any cell but errors.  Its group is the cell's text, or ``missing`` if there is
    none; only numbers add to the total.
    """
    wanted = named.groupBy("path").agg(
        *[F.min(F.when(F.lower("column_name") == name.lower(), F.col("col"))).alias(side)
          for side, name in (("group_col", group), ("measure_col", measure))])
    wanted = wanted.filter("group_col is not null and measure_col is not null")
    # One narrow row per workbook.
    found = cells.filter("sheet_row >= 2 and kind != 'error'").join(broadcast_if_small(wanted), "path")
    rows = found.groupBy("path", "sheet_row").agg(
        F.max(F.when((F.col("sheet_col") == F.col("group_col")) & (F.col("kind") == "text"), F.col("text"))).alias("group"),
        F.max(F.when((F.col("sheet_col") == F.col("measure_col")) & (F.col("kind") == "number"), F.col("num"))).alias("value"))
    # Counting workbooks from one row per workbook and group keeps large groups cheap.
    parts = rows.groupBy(F.coalesce("group", F.lit(missing)).alias("group"), "path").agg(F.sum("value").alias("total"), F.count("*").alias("row_count"))
    return parts.groupBy("group").agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"),
                                      F.sum("row_count").alias("row_count"), F.count("*").alias("workbooks"))


def _finished(parts: DataFrame, lake: str, table: str = "path") -> DataFrame:
    """Write all parts, then mark their tables complete; returns the tables as stored."""
    spark, run_id = parts.sparkSession, new_run_id()
    parts.write.parquet(f"{lake}/_staging/parts-{run_id}")
    sheets.mark_complete(spark.read.parquet(f"{lake}/_staging/parts-{run_id}"), table).write.parquet(
        f"{lake}/_staging/tables-{run_id}")
    return spark.read.parquet(f"{lake}/_staging/tables-{run_id}")


def store_as_entered(cells: DataFrame, named: DataFrame, table_names: DataFrame, lake: str) -> tuple[DataFrame, DataFrame]:
    """Store every sheet with all its rows and columns, nothing dropped or filled in.

    Returns the stored tables (``path, parquet_path, row_count, column_count``) and
    their columns (``path, col, header, data_type, row_count, missing``).  Sheets without
    a row below the header, and files that ``table_names`` (``path, table_name``) gives no name, are left out.
    Columns without any value are stored as text.
    """
    lake = qualified(cells.sparkSession, lake)
    extent = cells.groupBy("path").agg(F.max("sheet_row").alias("last_row")).filter("last_row >= 2")
    targets = extent.join(table_names.filter("table_name is not null"), "path").select(
        "path", "last_row", F.concat(F.lit(f"{lake}/"), "table_name", F.lit("/v1")).alias("parquet_path"))
    grid = named.join(targets, "path").select(
        "path", "parquet_path", F.col("col").alias("sheet_col"), "column_name",
        F.coalesce("data_type", F.lit("string")).alias("data_type"), "last_row")
    typed = sheets.typed_cells(cells, named, targets.select("path", "parquet_path"))
    tables = _finished(sheets.write_tables(typed, new_run_id(), grid=grid), lake)

    values = (cells.filter("sheet_row >= 2 and kind != 'error'")
              .groupBy("path", F.col("sheet_col").alias("col")).agg(F.count("*").alias("filled")))
    columns = (named.join(tables.select("path", "row_count"), "path").join(values, ["path", "col"], "left")
               .select("path", "col", "header", "data_type", "row_count",
                       (F.col("row_count") - F.coalesce("filled", F.lit(0))).alias("missing")))
    return tables, columns


def combine_by_columns(shapes: DataFrame, cells: DataFrame, named: DataFrame, lake: str) -> DataFrame:
    """Store the cleaned rows of all workbooks with the same columns, in the same order, as one table.

    Returns ``columns, types, workbooks, row_count, parquet_path`` per table.  A
    column's type is that of all workbooks if they agree, 'double' for whole and other
    numbers, else 'string'.  Rows keep their ``_source_path`` and ``_sheet_row``.
    """
    lake = qualified(cells.sparkSession, lake)
    full = shapes.filter("row_count > 0 and column_count > 0").withColumn(
        "parquet_path", F.concat(F.lit(f"{lake}/combined_"), F.md5(F.to_json("columns").cast("binary")), F.lit("/v1")))
    kinds = (full.select("parquet_path", F.posexplode("types").alias("place", "type"))
             .groupBy("parquet_path", "place").agg(F.sort_array(F.collect_set("type")).alias("types")))
    shared = (F.when(F.size("types") == 1, F.col("types")[0])
              .when(F.col("types") == F.array(F.lit("bigint"), F.lit("double")), "double").otherwise("string"))
    groups = (full.groupBy("parquet_path").agg(F.first("columns").alias("columns"), F.count("*").alias("workbooks"))
              .join(kinds.groupBy("parquet_path").agg(F.transform(
                  F.sort_array(F.collect_list(F.struct("place", shared.alias("type")))), lambda x: x["type"]).alias("types")),
                  "parquet_path"))
    kept = named.filter("data_type is not null").drop("data_type").join(full.select("path", "parquet_path"), "path")
    retyped = kept.join(groups, "parquet_path").withColumn(
        "data_type", F.element_at("types", F.array_position("columns", F.col("column_name")).cast("int"))).select(
        "path", "col", "column_name", "data_type")
    typed = sheets.typed_cells(cells, retyped, full.select("path", "parquet_path"))
    tables = _finished(sheets.write_tables(typed, new_run_id(), with_source=True), lake, "parquet_path")
    # A written version's folder carries the id of its run.
    stored = tables.select(F.regexp_replace("parquet_path", "/v1-[^/]*$", "/v1").alias("key"), "parquet_path", "row_count")
    return groups.withColumnRenamed("parquet_path", "key").join(stored, "key").select(
        "columns", "types", "workbooks", "row_count", "parquet_path")
