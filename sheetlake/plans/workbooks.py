"""Jobs over many workbooks at once, from the files of ``inbox_files``.

Each job takes ``(spark, data_dir)``.  Files that can't be read are written with their reason to a
quarantine folder under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest, sheets, workbook_search
from ..operators import workbook_tables as tables
from ..session import work_folder
from ..sources import workbooks as wb
from ..sources.files import workbooks
from ..sources.tables import read_table
from .ingest import _decoded, workbook_cells


def _sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cells, columns and paths of all readable workbooks."""
    decoded = _decoded(spark, data_dir)
    status = wb.status_of(decoded)
    status.filter("error is not null").write.parquet(work_folder(spark, "workbook-quarantine"))
    cells = wb.cells_of(decoded)
    columns = work_folder(spark, "workbook-columns")
    sheets.column_names(sheets.column_types(cells)).write.parquet(columns)
    return cells, spark.read.parquet(columns), status.filter("error is null").select("path")


def sales_workbooks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales and number of transactions per region, from all workbooks with such columns."""
    cells, named, _ = _sheets(spark, data_dir)
    report = tables.totals_by_text(cells, named, "Region", "Sales", missing="Unknown")
    return report.select(F.col("group").alias("region"), F.col("total").alias("total_sales"),
                         F.col("row_count").alias("transactions"), "workbooks").orderBy(F.desc("total_sales"), "region")


def uncleaned_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of all workbooks, loaded as they were entered, with their gaps."""
    cells, named, _ = _sheets(spark, data_dir)
    listing = workbooks(read_table(spark, data_dir, "inbox_files")).select("path", "file_name")
    names = ingest.table_names(listing, spark.createDataFrame([], ingest.LEDGER_SCHEMA))
    return tables.store_as_entered(cells, named, names, work_folder(spark, "uncleaned-lake"))[1]


def combine_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lake table for all workbooks that share their columns."""
    cells, named, readable = _sheets(spark, data_dir)
    combined = tables.combine_by_columns(sheets.shapes(readable, cells, named), cells, named, work_folder(spark, "combined-lake"))
    return combined.drop("parquet_path")


def search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word the workbooks that contain it, stored for later searches."""
    index = workbook_search.word_index(workbook_cells(spark, data_dir))
    return workbook_search.store_index(index, work_folder(spark, "word-index"))
