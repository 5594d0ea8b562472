"""Inventory jobs: row counts, table list, column catalog and table summary.

Each job takes ``(spark, data_dir)`` and registers the listed tables under their
own names before describing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog, relations
from ..sources.tables import read_table, register_tables

INVENTORY_TABLES = ["inbox_files", "ingest_ledger", "file_events", "collection_docs",
                    "staff", "shop_customers", "shop_products", "shop_orders"]

ROW_COUNT_SQL = """
SELECT 'inbox_files' AS table_name, count(*) AS row_count FROM inbox_files
UNION ALL SELECT 'ingest_ledger', count(*) FROM ingest_ledger
UNION ALL SELECT 'file_events', count(*) FROM file_events
UNION ALL SELECT 'collection_docs', count(*) FROM collection_docs
UNION ALL SELECT 'staff', count(*) FROM staff
UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
"""

TABLE_INVENTORY_SQL = """
SELECT table_name, 'table' AS kind, CAST(column_count AS INTEGER) AS column_count, row_count FROM (
  SELECT 'inbox_files' AS table_name, 4 AS column_count, count(*) AS row_count FROM inbox_files
  UNION ALL SELECT 'ingest_ledger', 10, count(*) FROM ingest_ledger
  UNION ALL SELECT 'file_events', 6, count(*) FROM file_events
  UNION ALL SELECT 'collection_docs', 3, count(*) FROM collection_docs
  UNION ALL SELECT 'staff', 5, count(*) FROM staff
  UNION ALL SELECT 'shop_customers', 7, count(*) FROM shop_customers
  UNION ALL SELECT 'shop_products', 4, count(*) FROM shop_products
  UNION ALL SELECT 'shop_orders', 9, count(*) FROM shop_orders
) ORDER BY table_name
"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows of each table."""
    return catalog.row_counts(register_tables(spark, data_dir, INVENTORY_TABLES))


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered tables with kind, column count and row count, sorted by name."""
    return catalog.inventory(register_tables(spark, data_dir, INVENTORY_TABLES))


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every table with position, Spark type and nullability."""
    return catalog.column_catalog(spark, register_tables(spark, data_dir, INVENTORY_TABLES))


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column names and five sample rows of the order table."""
    return catalog.table_info("shop_orders", read_table(spark, data_dir, "shop_orders"), "order_id", 5)


def shop_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns of the shop and staff tables and the columns of other tables that refer to them."""
    names = ["shop_orders", "shop_customers", "shop_products", "staff"]
    return relations.table_relations({name: read_table(spark, data_dir, name) for name in names})
