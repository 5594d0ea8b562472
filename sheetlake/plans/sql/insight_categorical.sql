-- insight_categorical: DuckDB statement of the same result over the shop tables.
WITH vc AS (
SELECT 'shop_orders' AS table_name, 'region' AS column_name, region AS value, count(*) AS count FROM shop_orders WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'shop_orders' AS table_name, 'channel' AS column_name, channel AS value, count(*) AS count FROM shop_orders WHERE channel IS NOT NULL GROUP BY channel
UNION ALL
SELECT 'shop_orders' AS table_name, 'note' AS column_name, note AS value, count(*) AS count FROM shop_orders WHERE note IS NOT NULL GROUP BY note
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_name' AS column_name, customer_name AS value, count(*) AS count FROM shop_customers WHERE customer_name IS NOT NULL GROUP BY customer_name
UNION ALL
SELECT 'shop_customers' AS table_name, 'city' AS column_name, city AS value, count(*) AS count FROM shop_customers WHERE city IS NOT NULL GROUP BY city
UNION ALL
SELECT 'shop_customers' AS table_name, 'region' AS column_name, region AS value, count(*) AS count FROM shop_customers WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'shop_products' AS table_name, 'product_name' AS column_name, product_name AS value, count(*) AS count FROM shop_products WHERE product_name IS NOT NULL GROUP BY product_name
UNION ALL
SELECT 'shop_products' AS table_name, 'category' AS column_name, category AS value, count(*) AS count FROM shop_products WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'staff' AS table_name, 'name' AS column_name, name AS value, count(*) AS count FROM staff WHERE name IS NOT NULL GROUP BY name
UNION ALL
SELECT 'staff' AS table_name, 'department' AS column_name, department AS value, count(*) AS count FROM staff WHERE department IS NOT NULL GROUP BY department
), cats AS (
SELECT 'shop_orders' AS table_name, 'region' AS column_name, (SELECT count(*) FROM shop_orders) AS rows
UNION ALL
SELECT 'shop_orders' AS table_name, 'channel' AS column_name, (SELECT count(*) FROM shop_orders) AS rows
UNION ALL
SELECT 'shop_orders' AS table_name, 'note' AS column_name, (SELECT count(*) FROM shop_orders) AS rows
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_name' AS column_name, (SELECT count(*) FROM shop_customers) AS rows
UNION ALL
SELECT 'shop_customers' AS table_name, 'city' AS column_name, (SELECT count(*) FROM shop_customers) AS rows
UNION ALL
SELECT 'shop_customers' AS table_name, 'region' AS column_name, (SELECT count(*) FROM shop_customers) AS rows
UNION ALL
SELECT 'shop_products' AS table_name, 'product_name' AS column_name, (SELECT count(*) FROM shop_products) AS rows
UNION ALL
SELECT 'shop_products' AS table_name, 'category' AS column_name, (SELECT count(*) FROM shop_products) AS rows
UNION ALL
SELECT 'staff' AS table_name, 'name' AS column_name, (SELECT count(*) FROM staff) AS rows
UNION ALL
SELECT 'staff' AS table_name, 'department' AS column_name, (SELECT count(*) FROM staff) AS rows
), agg AS (
  SELECT table_name, column_name, count(*) AS distinct_count,
    arg_min(value, (-count, value)) AS most_common FROM vc GROUP BY table_name, column_name
)
SELECT c.table_name, c.column_name, CAST(least(coalesce(a.distinct_count, 0), 10) AS BIGINT) AS unique_values, a.most_common,
  CASE WHEN c.rows > 0 THEN least(coalesce(a.distinct_count, 0), 10) / c.rows ELSE 0.0 END AS diversity_score,
  CAST(coalesce(a.distinct_count, 0) AS BIGINT) AS distinct_count
FROM cats c LEFT JOIN agg a USING (table_name, column_name)
