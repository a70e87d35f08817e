-- Text values longer than their declared length.
WITH v AS (
  SELECT 'categories' AS table_name, 'category_name' AS column_name, category_id AS row_id, length(category_name) AS length, 80 AS lim FROM categories UNION ALL
  SELECT 'customers', 'full_name', customer_id, length(full_name), 100 FROM customers UNION ALL
  SELECT 'customers', 'email', customer_id, length(email), 150 FROM customers UNION ALL
  SELECT 'customers', 'city', customer_id, length(city), 80 FROM customers UNION ALL
  SELECT 'customers', 'country', customer_id, length(country), 80 FROM customers UNION ALL
  SELECT 'sellers', 'business_name', seller_id, length(business_name), 120 FROM sellers UNION ALL
  SELECT 'sellers', 'email', seller_id, length(email), 150 FROM sellers UNION ALL
  SELECT 'sellers', 'city', seller_id, length(city), 80 FROM sellers UNION ALL
  SELECT 'sellers', 'country', seller_id, length(country), 80 FROM sellers UNION ALL
  SELECT 'products', 'product_name', product_id, length(product_name), 150 FROM products UNION ALL
  SELECT 'reviews', 'review_text', review_id, length(review_text), 500 FROM reviews UNION ALL
  SELECT 'item_returns', 'return_reason', return_id, length(return_reason), 200 FROM item_returns)
SELECT DISTINCT table_name, column_name, row_id, CAST(length AS INTEGER) AS length FROM v WHERE length > lim
