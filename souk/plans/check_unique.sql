-- Emails and category names repeated across different ids, ignoring case.
WITH v AS (
  SELECT DISTINCT 'customers' AS table_name, 'email' AS column_name, customer_id AS row_id, email AS value FROM customers WHERE email IS NOT NULL UNION ALL
  SELECT DISTINCT 'sellers', 'email', seller_id, email FROM sellers WHERE email IS NOT NULL UNION ALL
  SELECT DISTINCT 'categories', 'category_name', category_id, category_name FROM categories WHERE category_name IS NOT NULL),
     g AS (SELECT table_name, lower(value) AS lv FROM v GROUP BY table_name, lower(value) HAVING COUNT(DISTINCT row_id) >= 2)
SELECT DISTINCT v.table_name, v.column_name, v.row_id, v.value
FROM v JOIN g ON g.table_name = v.table_name AND g.lv = lower(v.value)
