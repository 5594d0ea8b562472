"""Profiling jobs over the shop tables: shape, missing values, statistics, insights.

Each job takes ``(spark, data_dir)`` and profiles ``shop_orders``,
``shop_customers``, ``shop_products`` and ``staff`` together in one plan.  The
``.sql`` files beside this module state the same results for DuckDB.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, profile
from ..sources.tables import read_table, read_tables

PROFILED_TABLES = ["shop_orders", "shop_customers", "shop_products", "staff"]

_SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    """The DuckDB statement of a profiling result, from ``sql/<name>.sql``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, PROFILED_TABLES)


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and column roles of each table."""
    return profile.shape(_tables(spark, data_dir))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, one aggregate pass per table."""
    return profile.missing(profile.column_stats(_tables(spark, data_dir)))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column."""
    tables = _tables(spark, data_dir)
    return profile.numeric_profile(profile.column_stats(tables), profile.numeric_quartiles(tables))


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of every string column."""
    return profile.top_values(profile.value_counts(_tables(spark, data_dir)), 10)


def quality_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total missing cells and completeness of each table."""
    return profile.completeness(profile.column_stats(_tables(spark, data_dir)))


def insight_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, deviation, range and outlier flag of every numeric column."""
    return profile.insight_numeric(profile.column_stats(_tables(spark, data_dir)))


def insight_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped unique count, most common value, diversity and distinct count per string column."""
    tables = _tables(spark, data_dir)
    return profile.insight_categorical(profile.column_stats(tables), profile.value_counts(tables))


def insight_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice to clean incomplete tables and to index large ones."""
    return profile.recommendations(profile.column_stats(_tables(spark, data_dir)))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per numeric then string column of each table."""
    tables = _tables(spark, data_dir)
    stats = profile.column_stats(tables)
    return profile.report(stats, profile.insight_categorical(stats, profile.value_counts(tables)))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of order quantity and amount, for tables too big for exact ones."""
    return profile.approx_quartiles(read_table(spark, data_dir, "shop_orders"), ["quantity", "sales_amount"])


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard cleaning of the order table: drop empty rows and columns, fill by type."""
    return cleaning.clean_table(read_table(spark, data_dir, "shop_orders"))


CLEAN_TABLE_SQL = """
SELECT coalesce(order_id, 0) AS order_id, coalesce(customer_id, 0) AS customer_id,
       coalesce(product_id, 0) AS product_id, order_date, coalesce(quantity, 0) AS quantity,
       coalesce(region, 'Unknown') AS region,
       CASE WHEN sales_amount IS NULL OR isnan(sales_amount) THEN 0 ELSE sales_amount END AS sales_amount,
       coalesce(channel, 'Unknown') AS channel, coalesce(note, 'Unknown') AS note
FROM shop_orders
WHERE NOT (order_id IS NULL AND customer_id IS NULL AND product_id IS NULL AND order_date IS NULL
           AND quantity IS NULL AND region IS NULL AND (sales_amount IS NULL OR isnan(sales_amount))
           AND channel IS NULL AND note IS NULL)
"""


DROP_EMPTY_ROWS_SQL = """
SELECT * FROM shop_orders
WHERE NOT (order_id IS NULL AND customer_id IS NULL AND product_id IS NULL AND order_date IS NULL
           AND quantity IS NULL AND region IS NULL AND (sales_amount IS NULL OR isnan(sales_amount))
           AND channel IS NULL AND note IS NULL)
"""

FILL_MISSING_SQL = """
SELECT coalesce(order_id, 0) AS order_id, coalesce(customer_id, 0) AS customer_id,
       coalesce(product_id, 0) AS product_id, order_date, coalesce(quantity, 0) AS quantity,
       coalesce(region, 'Unknown') AS region,
       CASE WHEN sales_amount IS NULL OR isnan(sales_amount) THEN 0 ELSE sales_amount END AS sales_amount,
       coalesce(channel, 'Unknown') AS channel, coalesce(note, 'Unknown') AS note
FROM shop_orders
"""

DROP_EMPTY_COLUMNS_SQL = "SELECT * FROM shop_orders"


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table without rows in which every value is missing."""
    return cleaning.drop_empty_rows(read_table(spark, data_dir, "shop_orders"))


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table without columns in which every value is missing."""
    return cleaning.drop_empty_columns(read_table(spark, data_dir, "shop_orders"))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table with missing text as 'Unknown' and missing numbers as 0."""
    return cleaning.fill_missing(read_table(spark, data_dir, "shop_orders"))
