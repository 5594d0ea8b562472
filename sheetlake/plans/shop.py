"""Sales queries over the shop tables users load from workbooks.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds ``shop_orders``,
``shop_customers``, ``shop_products`` and ``staff`` as Parquet.  The SQL
constants state the same results for DuckDB over the same tables and serve as
test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import relational as rel
from ..sources.tables import read_table, register_tables

SALES_SUMMARY_SQL = """
SELECT region,
       sum(sales_amount) FILTER (WHERE NOT isnan(sales_amount)) AS total_sales,
       count(*) AS transactions
FROM shop_orders GROUP BY region ORDER BY total_sales DESC NULLS LAST
"""

JOIN_REVENUE_SQL = """
SELECT o.order_id, c.customer_name, o.order_date, p.product_name,
       CASE WHEN isnan(p.price) THEN NULL ELSE o.quantity * p.price END AS revenue
FROM shop_orders o
JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN shop_products p ON o.product_id = p.product_id
"""

TOP_PRODUCTS_SQL = """
WITH t AS (
  SELECT product_id, sum(sales_amount) FILTER (WHERE NOT isnan(sales_amount)) AS total_sales
  FROM shop_orders WHERE product_id IS NOT NULL GROUP BY product_id
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product_id) AS INTEGER) AS rank,
         product_id, total_sales FROM t
)
SELECT r.rank, r.product_id, p.product_name, r.total_sales
FROM r LEFT JOIN shop_products p USING (product_id) WHERE r.rank <= 5 ORDER BY r.rank
"""

MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       sum(sales_amount) FILTER (WHERE NOT isnan(sales_amount)) AS revenue,
       count(*) AS orders
FROM shop_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

GROUP_AVERAGE_SQL = """
SELECT city, avg(age) AS avg_age FROM shop_customers GROUP BY city
"""

FILTER_PROJECT_SQL = """
SELECT id, name, salary FROM staff WHERE department = 'Engineering' AND salary > 80000
"""

AGGREGATED_VIEW_SQL = """
SELECT channel, region, CAST(sum(quantity) AS BIGINT) AS quantity_sum,
       avg(sales_amount) FILTER (WHERE NOT isnan(sales_amount)) AS sales_amount_avg
FROM shop_orders GROUP BY channel, region
"""

TABLE_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_id) AS INTEGER) AS position, *
FROM shop_orders ORDER BY order_id LIMIT 1000
"""


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales and transactions per region, largest total first."""
    orders = read_table(spark, data_dir, "shop_orders")
    return rel.group_totals(orders, "region", "sales_amount")


def join_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per order line: orders joined to customers and products."""
    return rel.line_revenue(read_table(spark, data_dir, "shop_orders"),
                            read_table(spark, data_dir, "shop_customers"),
                            read_table(spark, data_dir, "shop_products"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products with the highest total sales."""
    return rel.top_products(read_table(spark, data_dir, "shop_orders"),
                            read_table(spark, data_dir, "shop_products"), 5)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per calendar month of order date."""
    return rel.monthly_totals(read_table(spark, data_dir, "shop_orders"), "order_date", "sales_amount")


def group_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average customer age per city."""
    return rel.group_mean(read_table(spark, data_dir, "shop_customers"), "city", "age", "avg_age")


def filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and salaries of Engineering staff above 80000."""
    return rel.filter_project(read_table(spark, data_dir, "staff"), "Engineering", 80000)


def aggregated_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``shop_orders_aggregated``: quantity summed, amount averaged per channel and region."""
    orders = read_table(spark, data_dir, "shop_orders")
    return rel.aggregated_view(spark, orders, ["channel", "region"],
                               {"quantity": "sum", "sales_amount": "avg"}, "shop_orders_aggregated")


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first thousand order rows in order_id order."""
    return rel.preview(read_table(spark, data_dir, "shop_orders"), "order_id", 1000)


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run user SQL with bound parameters over the registered shop tables.

    The example asks for each channel's sales per region above a minimum amount,
    with the threshold and channel passed as named parameters rather than
    pasted into the text.
    """
    register_tables(spark, data_dir, ["shop_orders", "shop_customers", "shop_products", "staff"])
    return run_sql(spark, """
        SELECT o.region, p.category, count(*) AS orders, sum(o.sales_amount) AS sales
        FROM shop_orders o LEFT JOIN shop_products p ON o.product_id = p.product_id
        WHERE o.sales_amount > :min_amount AND o.channel = :channel
        GROUP BY o.region, p.category
    """, {"min_amount": 100.0, "channel": "web"})


def run_sql(spark: SparkSession, query: str, params: dict | list | None = None) -> DataFrame:
    """Run one SQL statement with named (``:name``) or positional (``?``) parameters."""
    return spark.sql(query, args=params) if params else spark.sql(query)


def run_script(spark: SparkSession, statements: list[str], params: list | None = None) -> DataFrame | None:
    """Run statements in order; returns the result of the last one."""
    result = None
    for i, statement in enumerate(statements):
        args = params[i] if params else None
        result = run_sql(spark, statement, args)
    return result


def sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table, insert into it, read it and drop a helper view, in order.

    The table is written under the session's shared work folder.
    """
    from ..session import work_folder

    register_tables(spark, data_dir, ["staff"])
    location = work_folder(spark, "sql-script")
    name = "staff_by_department_" + location.rsplit("-", 1)[-1]
    run_script(spark, [
        "CREATE OR REPLACE TEMPORARY VIEW staff_clean AS "
        "SELECT id, name, trim(department) AS department, salary FROM staff",
        f"CREATE TABLE {name} (department STRING, staff BIGINT, payroll BIGINT) "
        f"USING parquet LOCATION '{location}'",
        f"INSERT INTO {name} SELECT department, count(*), sum(salary) FROM staff_clean "
        "WHERE department IS NOT NULL GROUP BY department",
        f"INSERT INTO {name} SELECT 'unassigned', count(*), sum(salary) FROM staff_clean "
        "WHERE department IS NULL",
        "DROP VIEW staff_clean",
    ])
    return spark.table(name)


PARQUET_LOAD_SQL = "SELECT * FROM shop_orders"


def parquet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register shop_orders.parquet as the view 'shop_orders' and return it."""
    from ..sources.tables import load_parquet

    return load_parquet(spark, f"{data_dir.rstrip('/')}/shop_orders.parquet")
