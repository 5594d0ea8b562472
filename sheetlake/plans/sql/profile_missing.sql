-- profile_missing: DuckDB statement of the same result over the shop tables.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS missing FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS missing FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS missing FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS missing FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS missing FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS missing FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'sales_amount' AS column_name, count(*) FILTER (WHERE sales_amount IS NULL OR isnan(sales_amount)) AS missing FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'channel' AS column_name, count(*) FILTER (WHERE channel IS NULL) AS missing FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'note' AS column_name, count(*) FILTER (WHERE note IS NULL) AS missing FROM shop_orders
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS missing FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL) AS missing FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS missing FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS missing FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS missing FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'spend' AS column_name, count(*) FILTER (WHERE spend IS NULL OR isnan(spend)) AS missing FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'signup_date' AS column_name, count(*) FILTER (WHERE signup_date IS NULL) AS missing FROM shop_customers
UNION ALL
SELECT 'shop_products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS missing FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS missing FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS missing FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS missing FROM shop_products
UNION ALL
SELECT 'staff' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS missing FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS missing FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'department' AS column_name, count(*) FILTER (WHERE department IS NULL) AS missing FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'salary' AS column_name, count(*) FILTER (WHERE salary IS NULL) AS missing FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'hire_date' AS column_name, count(*) FILTER (WHERE hire_date IS NULL) AS missing FROM staff
