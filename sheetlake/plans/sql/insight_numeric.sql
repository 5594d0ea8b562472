-- insight_numeric: DuckDB statement of the same result over the shop tables.
WITH s AS (
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(CAST(order_id AS DOUBLE)) AS count, avg(CAST(order_id AS DOUBLE)) AS mean, stddev_samp(CAST(order_id AS DOUBLE)) AS std, min(CAST(order_id AS DOUBLE)) AS min, quantile_cont(CAST(order_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(order_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(order_id AS DOUBLE), 0.75) AS p75, max(CAST(order_id AS DOUBLE)) AS max FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(CAST(customer_id AS DOUBLE)) AS count, avg(CAST(customer_id AS DOUBLE)) AS mean, stddev_samp(CAST(customer_id AS DOUBLE)) AS std, min(CAST(customer_id AS DOUBLE)) AS min, quantile_cont(CAST(customer_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(customer_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(customer_id AS DOUBLE), 0.75) AS p75, max(CAST(customer_id AS DOUBLE)) AS max FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'product_id' AS column_name, count(CAST(product_id AS DOUBLE)) AS count, avg(CAST(product_id AS DOUBLE)) AS mean, stddev_samp(CAST(product_id AS DOUBLE)) AS std, min(CAST(product_id AS DOUBLE)) AS min, quantile_cont(CAST(product_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_id AS DOUBLE), 0.75) AS p75, max(CAST(product_id AS DOUBLE)) AS max FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'quantity' AS column_name, count(CAST(quantity AS DOUBLE)) AS count, avg(CAST(quantity AS DOUBLE)) AS mean, stddev_samp(CAST(quantity AS DOUBLE)) AS std, min(CAST(quantity AS DOUBLE)) AS min, quantile_cont(CAST(quantity AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(quantity AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(quantity AS DOUBLE), 0.75) AS p75, max(CAST(quantity AS DOUBLE)) AS max FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'sales_amount' AS column_name, count(CAST(CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS DOUBLE), 0.75) AS p75, max(CAST(CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS DOUBLE)) AS max FROM shop_orders
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, count(CAST(customer_id AS DOUBLE)) AS count, avg(CAST(customer_id AS DOUBLE)) AS mean, stddev_samp(CAST(customer_id AS DOUBLE)) AS std, min(CAST(customer_id AS DOUBLE)) AS min, quantile_cont(CAST(customer_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(customer_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(customer_id AS DOUBLE), 0.75) AS p75, max(CAST(customer_id AS DOUBLE)) AS max FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'age' AS column_name, count(CAST(age AS DOUBLE)) AS count, avg(CAST(age AS DOUBLE)) AS mean, stddev_samp(CAST(age AS DOUBLE)) AS std, min(CAST(age AS DOUBLE)) AS min, quantile_cont(CAST(age AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(age AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(age AS DOUBLE), 0.75) AS p75, max(CAST(age AS DOUBLE)) AS max FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'spend' AS column_name, count(CAST(CASE WHEN isnan(spend) THEN NULL ELSE spend END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(spend) THEN NULL ELSE spend END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(spend) THEN NULL ELSE spend END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(spend) THEN NULL ELSE spend END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(spend) THEN NULL ELSE spend END AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(CASE WHEN isnan(spend) THEN NULL ELSE spend END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN isnan(spend) THEN NULL ELSE spend END AS DOUBLE), 0.75) AS p75, max(CAST(CASE WHEN isnan(spend) THEN NULL ELSE spend END AS DOUBLE)) AS max FROM shop_customers
UNION ALL
SELECT 'shop_products' AS table_name, 'product_id' AS column_name, count(CAST(product_id AS DOUBLE)) AS count, avg(CAST(product_id AS DOUBLE)) AS mean, stddev_samp(CAST(product_id AS DOUBLE)) AS std, min(CAST(product_id AS DOUBLE)) AS min, quantile_cont(CAST(product_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_id AS DOUBLE), 0.75) AS p75, max(CAST(product_id AS DOUBLE)) AS max FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'price' AS column_name, count(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS DOUBLE), 0.75) AS p75, max(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS DOUBLE)) AS max FROM shop_products
UNION ALL
SELECT 'staff' AS table_name, 'id' AS column_name, count(CAST(id AS DOUBLE)) AS count, avg(CAST(id AS DOUBLE)) AS mean, stddev_samp(CAST(id AS DOUBLE)) AS std, min(CAST(id AS DOUBLE)) AS min, quantile_cont(CAST(id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(id AS DOUBLE), 0.75) AS p75, max(CAST(id AS DOUBLE)) AS max FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'salary' AS column_name, count(CAST(salary AS DOUBLE)) AS count, avg(CAST(salary AS DOUBLE)) AS mean, stddev_samp(CAST(salary AS DOUBLE)) AS std, min(CAST(salary AS DOUBLE)) AS min, quantile_cont(CAST(salary AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(salary AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(salary AS DOUBLE), 0.75) AS p75, max(CAST(salary AS DOUBLE)) AS max FROM staff
)
SELECT table_name, column_name, mean, std, min, max,
  coalesce(mean > 0 AND std > mean, false) AS outliers_potential FROM s
