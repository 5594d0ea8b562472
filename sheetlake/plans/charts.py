"""Chart and exploration jobs over the shop tables.

Each job takes ``(spark, data_dir)``.  The SQL constants state the same results
for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import numeric_columns
from ..operators import charts
from ..sources.tables import read_table, read_tables

CHART_BAR_MEAN_SQL = """
SELECT region AS x, avg(sales_amount) FILTER (WHERE NOT isnan(sales_amount)) AS y_mean
FROM shop_orders WHERE region IS NOT NULL GROUP BY region ORDER BY x
"""

CHART_FREQUENCY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, region) AS INTEGER) AS rank,
       region AS label, count(*) AS value
FROM shop_orders WHERE region IS NOT NULL GROUP BY region
ORDER BY rank LIMIT 10
"""

CHART_XY_SQL = """
SELECT quantity AS x, sales_amount AS y FROM shop_orders
WHERE quantity IS NOT NULL AND sales_amount IS NOT NULL AND NOT isnan(sales_amount)
"""

CHART_LINE_INDEX_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_id) - 1 AS BIGINT) AS idx, order_id, sales_amount AS value
FROM shop_orders
"""

CHART_HISTOGRAM_SQL = """
WITH v AS (SELECT sales_amount AS v FROM shop_orders WHERE sales_amount IS NOT NULL AND NOT isnan(sales_amount)),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo, hi, (hi - lo) / 20.0 AS w FROM b, range(20) t(i) WHERE lo IS NOT NULL),
c AS (
  SELECT CAST(CASE WHEN b.hi = b.lo THEN 0 ELSE least(floor((v.v - b.lo) / ((b.hi - b.lo) / 20.0)), 19) END AS INTEGER) AS bin,
         count(*) AS n
  FROM v, b GROUP BY 1
)
SELECT bins.bin, lo + bins.bin * w AS lower, lo + (bins.bin + 1) * w AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM bins LEFT JOIN c USING (bin) ORDER BY bin
"""

EXPLORE_PIVOT_SQL = """
SELECT channel, region, CAST(sum(quantity) AS BIGINT) AS quantity_sum, count(*) AS orders
FROM shop_orders WHERE order_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
GROUP BY channel, region
"""

EXPLORE_CORRELATION_SQL = """
WITH p AS (
  SELECT 'order_id' AS a, 'customer_id' AS b, order_id::DOUBLE AS x, customer_id::DOUBLE AS y FROM shop_orders
  UNION ALL SELECT 'order_id', 'product_id', order_id, product_id FROM shop_orders
  UNION ALL SELECT 'order_id', 'quantity', order_id, quantity FROM shop_orders
  UNION ALL SELECT 'order_id', 'sales_amount', order_id, sales_amount FROM shop_orders
  UNION ALL SELECT 'customer_id', 'product_id', customer_id, product_id FROM shop_orders
  UNION ALL SELECT 'customer_id', 'quantity', customer_id, quantity FROM shop_orders
  UNION ALL SELECT 'customer_id', 'sales_amount', customer_id, sales_amount FROM shop_orders
  UNION ALL SELECT 'product_id', 'quantity', product_id, quantity FROM shop_orders
  UNION ALL SELECT 'product_id', 'sales_amount', product_id, sales_amount FROM shop_orders
  UNION ALL SELECT 'quantity', 'sales_amount', quantity, sales_amount FROM shop_orders
), f AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y))
SELECT a AS col_a, b AS col_b,
       CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
            ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r,
       count(*) AS n
FROM f GROUP BY a, b
"""

CHART_TABLES = ["shop_orders", "shop_customers", "shop_products", "staff"]


def chart_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart type and axes for each shop table, from its column roles."""
    return charts.chart_auto(spark, read_tables(spark, data_dir, CHART_TABLES))


def chart_bar_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order amount per region over the whole table."""
    return charts.bar_mean(read_table(spark, data_dir, "shop_orders"), "region", "sales_amount")


def chart_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent regions with their counts."""
    return charts.frequency(read_table(spark, data_dir, "shop_orders"), "region", 10)


def chart_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter pairs of quantity and amount."""
    return charts.xy_pairs(read_table(spark, data_dir, "shop_orders"), "quantity", "sales_amount")


def chart_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order amount against row position in order_id order."""
    return charts.line_index(read_table(spark, data_dir, "shop_orders"), "sales_amount", "order_id")


def chart_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histogram of order amounts."""
    return charts.histogram(read_table(spark, data_dir, "shop_orders"), "sales_amount", 20)


def explore_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and order count per channel and region for March 2026."""
    orders = read_table(spark, data_dir, "shop_orders")
    march = orders.filter(F.col("order_date").between(F.lit("2026-03-01").cast("date"),
                                                     F.lit("2026-03-31").cast("date")))
    return charts.pivot_long(march, "channel", "region", "quantity")


def explore_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric order columns."""
    orders = read_table(spark, data_dir, "shop_orders")
    return charts.correlation(orders, numeric_columns(orders))
