-- profile_shape: DuckDB statement of the same result over the shop tables.
SELECT 'shop_orders' AS table_name, count(*) AS rows, CAST(9 AS INTEGER) AS columns, CAST(5 AS INTEGER) AS numeric_columns, CAST(3 AS INTEGER) AS categorical_columns FROM shop_orders
UNION ALL
SELECT 'shop_customers' AS table_name, count(*) AS rows, CAST(7 AS INTEGER) AS columns, CAST(3 AS INTEGER) AS numeric_columns, CAST(3 AS INTEGER) AS categorical_columns FROM shop_customers
UNION ALL
SELECT 'shop_products' AS table_name, count(*) AS rows, CAST(4 AS INTEGER) AS columns, CAST(2 AS INTEGER) AS numeric_columns, CAST(2 AS INTEGER) AS categorical_columns FROM shop_products
UNION ALL
SELECT 'staff' AS table_name, count(*) AS rows, CAST(5 AS INTEGER) AS columns, CAST(2 AS INTEGER) AS numeric_columns, CAST(2 AS INTEGER) AS categorical_columns FROM staff
