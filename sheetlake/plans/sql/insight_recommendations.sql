-- insight_recommendations: DuckDB statement of the same result over the shop tables.
WITH q AS (
WITH m AS (
  SELECT 'shop_orders' AS table_name, CAST(count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE order_date IS NULL) + count(*) FILTER (WHERE quantity IS NULL) + count(*) FILTER (WHERE region IS NULL) + count(*) FILTER (WHERE sales_amount IS NULL OR isnan(sales_amount)) + count(*) FILTER (WHERE channel IS NULL) + count(*) FILTER (WHERE note IS NULL) AS BIGINT) AS total_missing, count(*) AS rows, 9 AS columns FROM shop_orders
  UNION ALL
  SELECT 'shop_customers' AS table_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE customer_name IS NULL) + count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE region IS NULL) + count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE spend IS NULL OR isnan(spend)) + count(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS total_missing, count(*) AS rows, 7 AS columns FROM shop_customers
  UNION ALL
  SELECT 'shop_products' AS table_name, CAST(count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE product_name IS NULL) + count(*) FILTER (WHERE category IS NULL) + count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS BIGINT) AS total_missing, count(*) AS rows, 4 AS columns FROM shop_products
  UNION ALL
  SELECT 'staff' AS table_name, CAST(count(*) FILTER (WHERE id IS NULL) + count(*) FILTER (WHERE name IS NULL) + count(*) FILTER (WHERE department IS NULL) + count(*) FILTER (WHERE salary IS NULL) + count(*) FILTER (WHERE hire_date IS NULL) AS BIGINT) AS total_missing, count(*) AS rows, 5 AS columns FROM staff
  )
  SELECT table_name, total_missing,
    CASE WHEN rows > 0 THEN 1 - total_missing / (rows * columns) END AS completeness,
    CASE WHEN rows > 0 THEN 100 * (1 - total_missing / (rows * columns)) END AS completeness_pct
  FROM m
), n AS (
SELECT 'shop_orders' AS table_name, count(*) AS rows FROM shop_orders
UNION ALL
SELECT 'shop_customers' AS table_name, count(*) AS rows FROM shop_customers
UNION ALL
SELECT 'shop_products' AS table_name, count(*) AS rows FROM shop_products
UNION ALL
SELECT 'staff' AS table_name, count(*) AS rows FROM staff
)
SELECT table_name, 'clean_data' AS advice FROM q WHERE completeness < 0.9
UNION ALL
SELECT table_name, 'large_table' AS advice FROM n WHERE rows > 100000
