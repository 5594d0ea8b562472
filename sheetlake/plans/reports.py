"""Reports over the shop tables and the ingest ledger.

Each job is ``job(spark, data_dir)``; the ``*_SQL`` constants state the same
result for DuckDB.  Repeated order rows (same ``order_id``) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.joins import salted_join
from ..sources.tables import read_table

SALES_DASHBOARD_SQL = """
WITH o AS (
  SELECT DISTINCT ON (order_id) o.order_id, o.customer_id, c.region, p.category,
         CASE WHEN isnan(o.sales_amount) THEN NULL ELSE o.sales_amount END AS amount
  FROM shop_orders o LEFT JOIN shop_customers c USING (customer_id) LEFT JOIN shop_products p USING (product_id)
)
SELECT CAST(grouping(region) + grouping(category) AS INT) AS level, region, category, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, sum(amount) AS sales
FROM o GROUP BY ROLLUP (region, category)
"""

SALES_TREND_SQL = r"""
WITH o AS (
  SELECT DISTINCT ON (order_id) lower(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region,
         CAST(date_trunc('month', order_date) AS DATE) AS month,
         CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS amount
  FROM shop_orders
), months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM o
), grid AS (SELECT DISTINCT o.region, m.month FROM o, months m),
s AS (
  SELECT g.region, g.month, coalesce(sum(o.amount), 0) AS sales
  FROM grid g LEFT JOIN o ON o.region IS NOT DISTINCT FROM g.region AND o.month = g.month GROUP BY 1, 2
)
SELECT region, month, sales, sales - lag(sales) OVER w AS change,
       avg(sales) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg,
       sum(sales) OVER (w ROWS UNBOUNDED PRECEDING) AS running_total
FROM s WINDOW w AS (PARTITION BY region ORDER BY month)
"""

CUSTOMER_CHURN_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM shop_orders WHERE customer_id IS NOT NULL
), l AS (SELECT *, lag(month) OVER (PARTITION BY customer_id ORDER BY month) AS earlier FROM a),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM a),
c AS (
  SELECT m.month, count(customer_id) AS active, count(*) FILTER (customer_id IS NOT NULL AND earlier IS NULL) AS new,
         count(*) FILTER (earlier = m.month - INTERVAL 1 MONTH) AS kept,
         count(*) FILTER (earlier < m.month - INTERVAL 1 MONTH) AS returned
  FROM months m LEFT JOIN l USING (month) GROUP BY 1
)
SELECT month, active, new, kept, returned, coalesce(lag(active) OVER (ORDER BY month), 0) - kept AS lost FROM c
"""

CUSTOMER_ORDER_MATCH_SQL = """
WITH o AS (
  SELECT DISTINCT ON (order_id) customer_id, order_date,
         CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS amount FROM shop_orders
), t AS (SELECT customer_id, count(*) AS orders, sum(amount) AS sales, max(order_date) AS last_order FROM o GROUP BY 1)
SELECT coalesce(c.customer_id, t.customer_id) AS customer_id,
       CASE WHEN c.customer_id IS NULL THEN 'unknown_customer' WHEN t.orders IS NULL THEN 'no_orders' ELSE 'matched' END AS match,
       c.customer_name, coalesce(t.orders, 0) AS orders, t.sales, t.last_order
FROM shop_customers c FULL JOIN t ON c.customer_id = t.customer_id
"""

STALE_TABLES_SQL = """
WITH e AS (SELECT DISTINCT event_id, path, event_time FROM file_events
           WHERE NOT is_directory AND event_type IN ('created', 'modified'))
SELECT l.file_path, l.table_name, l.processed_at, count(*) AS edits, min(event_time) AS first_edit, max(event_time) AS last_edit
FROM ingest_ledger l JOIN e ON e.path = l.file_path AND e.event_time > l.processed_at
WHERE l.status = 'success' GROUP BY ALL
"""


def _orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct orders with these columns and ``amount``, which is null where it is missing or not a number."""
    amount = F.when(~F.isnan("sales_amount"), F.col("sales_amount")).alias("amount")
    return read_table(spark, data_dir, "shop_orders").dropDuplicates(["order_id"]).select(*columns, amount)


def _month(day: str) -> Column:
    return F.trunc(F.col(day), "month").alias("month")


def _months(df: DataFrame) -> DataFrame:
    """Every month from the first to the last in ``df``: a few rows."""
    span = df.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter("first is not null")
    return span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))


def sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by region and category with subtotals per region (level 1) and a grand total (level 2)."""
    customers = read_table(spark, data_dir, "shop_customers").select("customer_id", "region")
    products = read_table(spark, data_dir, "shop_products").select("product_id", "category")
    orders = _orders(spark, data_dir, "customer_id", "product_id")
    full = salted_join(salted_join(orders, customers, "customer_id", "left"), products, "product_id", "left")
    # One row per customer and group first: customers are then counted over far fewer rows.
    per_customer = full.groupBy("region", "category", "customer_id").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("sales"))
    return per_customer.rollup("region", "category").agg(
        F.grouping_id().alias("id"), F.sum("orders").alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum("sales").alias("sales")).select(
        F.bit_count("id").cast("int").alias("level"), "region", "category", "orders", "customers", "sales")


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per region with the change, a three-month average and a running total."""
    region = F.lower(F.regexp_replace("region", r"(?U)^\s+|\s+$", "")).alias("region")
    sales = _orders(spark, data_dir, region, _month("order_date")).groupBy("region", "month").agg(F.sum("amount").alias("amount"))
    regions = sales.select("region").distinct()
    every = regions.join(F.broadcast(_months(sales)))  # a report's regions times its months
    filled = every.alias("e").join(sales.alias("s"), F.expr("e.region <=> s.region and e.month = s.month"), "left").select(
        "e.region", "e.month", F.coalesce("s.amount", F.lit(0.0)).alias("sales"))
    by_month = Window.partitionBy("region").orderBy("month")
    return filled.select("region", "month", "sales", (F.col("sales") - F.lag("sales").over(by_month)).alias("change"),
                         F.avg("sales").over(by_month.rowsBetween(-2, 0)).alias("moving_avg"),
                         F.sum("sales").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"))


def customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, kept, returned and lost customers per month."""
    active = (read_table(spark, data_dir, "shop_orders").filter("customer_id is not null")
              .select("customer_id", _month("order_date")).distinct())
    earlier = F.lag("month").over(Window.partitionBy("customer_id").orderBy("month"))
    gap = F.months_between("month", "earlier")
    counts = active.withColumn("earlier", earlier).groupBy("month").agg(
        F.count("*").alias("active"), F.count_if(F.col("earlier").isNull()).alias("new"),
        F.count_if(gap == 1).alias("kept"), F.count_if(gap > 1).alias("returned"))
    filled = _months(counts).join(counts, "month", "left").na.fill(0)
    # One row per month, so the window over all of them is small.
    before = F.coalesce(F.lag("active").over(Window.orderBy("month")), F.lit(0))
    return filled.withColumn("lost", before - F.col("kept"))


def customer_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers without orders, orders without a known customer, and those that match."""
    totals = _orders(spark, data_dir, "customer_id", "order_date").groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("sales"), F.max("order_date").alias("last_order"))
    customers = read_table(spark, data_dir, "shop_customers").select("customer_id", "customer_name")
    match = (F.when(F.col("customer_name").isNull(), "unknown_customer").when(F.col("orders").isNull(), "no_orders")
             .otherwise("matched"))
    return customers.join(totals, "customer_id", "full").select(
        "customer_id", match.alias("match"), "customer_name", F.coalesce("orders", F.lit(0)).alias("orders"), "sales", "last_order")


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded tables whose workbook was saved again after the last load."""
    loaded = read_table(spark, data_dir, "ingest_ledger").filter("status = 'success'").select(
        F.col("file_path").alias("path"), "table_name", "processed_at")
    edits = read_table(spark, data_dir, "file_events").filter(
        "not is_directory and event_type in ('created', 'modified')").dropDuplicates(["event_id"]).select("path", "event_time")
    return (salted_join(edits, loaded, "path").filter("event_time > processed_at")
            .groupBy(F.col("path").alias("file_path"), "table_name", "processed_at")
            .agg(F.count("*").alias("edits"), F.min("event_time").alias("first_edit"), F.max("event_time").alias("last_edit")))
