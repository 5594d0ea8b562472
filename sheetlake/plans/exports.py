"""Export and lake-maintenance jobs: files out, table versions, updates, backups.

Each job takes ``(spark, data_dir)`` and writes under a fresh folder of the
session's shared work folder, then reads its output back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dml
from ..session import work_folder
from ..sinks import export, lake
from ..sources.tables import read_table, register_tables

EXPORT_AS_OF = datetime(2026, 7, 2, 13, 5, 9)
SNAPSHOT_TABLES = ["shop_orders", "shop_customers", "shop_products", "staff"]

CUSTOMERS_SQL = "SELECT * FROM shop_customers"
CUSTOMERS_TEXT_SQL = ("SELECT customer_id, customer_name, city, region, age, "
                      "CASE WHEN isnan(spend) THEN NULL ELSE spend END AS spend, signup_date FROM shop_customers")
TABLE_UPDATE_SQL = """
SELECT id, name, department, CASE WHEN department = 'Marketing' THEN salary + 1000 ELSE salary END AS salary, hire_date
FROM staff
"""
TABLE_DELETE_SQL = """
SELECT * FROM staff WHERE NOT coalesce(hire_date < DATE '2016-01-01', false)
"""


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop_customers to '<lake>/shop_customers_<YYYYmmdd_HHMMSS>.parquet' and read it back."""
    folder = work_folder(spark, "exports")
    path = f"{folder}/{export.export_name('shop_customers', EXPORT_AS_OF, 'parquet')}"
    export.to_parquet(read_table(spark, data_dir, "shop_customers"), path)
    return spark.read.parquet(path)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop_customers as CSV with a header and read it back with the same schema."""
    customers = read_table(spark, data_dir, "shop_customers")
    path = f"{work_folder(spark, 'exports')}/shop_customers.csv"
    if not export.to_csv(customers, path):
        return spark.createDataFrame([], customers.schema)
    return export.read_csv(spark, path, customers.schema)


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop_customers as JSON records keeping nulls, read back with the same schema."""
    customers = read_table(spark, data_dir, "shop_customers")
    path = f"{work_folder(spark, 'exports')}/shop_customers.json"
    export.to_json(customers, path)
    return spark.read.schema(customers.schema).json(path)


def export_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop_orders as workbooks split by region and the sheet row limit; returns the manifest."""
    orders = read_table(spark, data_dir, "shop_orders")
    return export.to_workbooks(orders, "region", f"{work_folder(spark, 'exports')}/shop_orders_workbooks")


def lake_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the registered shop tables with a manifest of schemas and row counts."""
    tables = register_tables(spark, data_dir, SNAPSHOT_TABLES)
    return lake.snapshot(spark, tables, work_folder(spark, "backup"))


def table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise Marketing salaries by 1000 as a new version of the staff lake table."""
    root = work_folder(spark, "lake")
    lake.replace_table(spark, read_table(spark, data_dir, "staff"), root, "staff", "00000001")
    result = dml.update(spark, root, "staff", F.col("department") == F.lit("Marketing"),
                        {"salary": F.col("salary") + F.lit(1000)})
    return result.table


def table_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete staff hired before 2016 as a new version of the staff lake table."""
    root = work_folder(spark, "lake")
    lake.replace_table(spark, read_table(spark, data_dir, "staff"), root, "staff", "00000001")
    result = dml.delete(spark, root, "staff", F.col("hire_date") < F.lit("2016-01-01").cast("date"))
    return result.table
