-- Distinct rows breaking each integrity rule, per table.
WITH
cat AS (SELECT DISTINCT * FROM categories),
cu AS (SELECT DISTINCT * FROM customers),
se AS (SELECT DISTINCT * FROM sellers),
pr AS (SELECT DISTINCT * FROM products),
od AS (SELECT DISTINCT * FROM shop_orders),
oi AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT DISTINCT * FROM commissions),
rv AS (SELECT DISTINCT * FROM reviews),
rt AS (SELECT DISTINCT * FROM item_returns),
counts AS (
  SELECT 'categories' AS table_name, 'primary_key' AS rule, COUNT(*) FILTER (WHERE category_id IS NULL OR category_id IN (SELECT category_id FROM categories GROUP BY 1 HAVING COUNT(*) > 1)) AS violations FROM cat
  UNION ALL SELECT 'categories', 'not_null', COUNT(*) FILTER (WHERE category_id IS NULL OR category_name IS NULL) FROM cat
  UNION ALL SELECT 'categories', 'length', COUNT(*) FILTER (WHERE length(category_name) > 80) FROM cat
  UNION ALL SELECT 'customers', 'primary_key', COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers GROUP BY 1 HAVING COUNT(*) > 1)) FROM cu
  UNION ALL SELECT 'customers', 'not_null', COUNT(*) FILTER (WHERE customer_id IS NULL OR full_name IS NULL OR email IS NULL OR signup_date IS NULL) FROM cu
  UNION ALL SELECT 'customers', 'length', COUNT(*) FILTER (WHERE length(full_name) > 100 OR length(email) > 150 OR length(city) > 80 OR length(country) > 80) FROM cu
  UNION ALL SELECT 'sellers', 'primary_key', COUNT(*) FILTER (WHERE seller_id IS NULL OR seller_id IN (SELECT seller_id FROM sellers GROUP BY 1 HAVING COUNT(*) > 1)) FROM se
  UNION ALL SELECT 'sellers', 'not_null', COUNT(*) FILTER (WHERE seller_id IS NULL OR business_name IS NULL OR email IS NULL OR joined_date IS NULL) FROM se
  UNION ALL SELECT 'sellers', 'length', COUNT(*) FILTER (WHERE length(business_name) > 120 OR length(email) > 150 OR length(city) > 80 OR length(country) > 80) FROM se
  UNION ALL SELECT 'products', 'primary_key', COUNT(*) FILTER (WHERE product_id IS NULL OR product_id IN (SELECT product_id FROM products GROUP BY 1 HAVING COUNT(*) > 1)) FROM pr
  UNION ALL SELECT 'products', 'not_null', COUNT(*) FILTER (WHERE product_id IS NULL OR seller_id IS NULL OR category_id IS NULL OR product_name IS NULL OR price IS NULL OR stock_quantity IS NULL OR created_at IS NULL) FROM pr
  UNION ALL SELECT 'products', 'length', COUNT(*) FILTER (WHERE length(product_name) > 150) FROM pr
  UNION ALL SELECT 'products', 'foreign_key', COUNT(*) FILTER (WHERE seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) OR category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)) FROM pr
  UNION ALL SELECT 'shop_orders', 'primary_key', COUNT(*) FILTER (WHERE order_id IS NULL OR order_id IN (SELECT order_id FROM shop_orders GROUP BY 1 HAVING COUNT(*) > 1)) FROM od
  UNION ALL SELECT 'shop_orders', 'not_null', COUNT(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR order_status IS NULL OR payment_method IS NULL OR total_amount IS NULL) FROM od
  UNION ALL SELECT 'shop_orders', 'enum', COUNT(*) FILTER (WHERE (order_status IS NOT NULL AND lower(trim(order_status)) NOT IN ('placed', 'shipped', 'delivered', 'cancelled', 'returned')) OR (payment_method IS NOT NULL AND lower(trim(payment_method)) NOT IN ('card', 'upi', 'netbanking', 'cod', 'wallet'))) FROM od
  UNION ALL SELECT 'shop_orders', 'foreign_key', COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) FROM od
  UNION ALL SELECT 'order_items', 'primary_key', COUNT(*) FILTER (WHERE order_item_id IS NULL OR order_item_id IN (SELECT order_item_id FROM order_items GROUP BY 1 HAVING COUNT(*) > 1)) FROM oi
  UNION ALL SELECT 'order_items', 'not_null', COUNT(*) FILTER (WHERE order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR quantity IS NULL OR unit_price IS NULL OR line_total IS NULL) FROM oi
  UNION ALL SELECT 'order_items', 'foreign_key', COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) OR seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) FROM oi
  UNION ALL SELECT 'commissions', 'primary_key', COUNT(*) FILTER (WHERE commission_id IS NULL OR commission_id IN (SELECT commission_id FROM commissions GROUP BY 1 HAVING COUNT(*) > 1)) FROM co
  UNION ALL SELECT 'commissions', 'not_null', COUNT(*) FILTER (WHERE commission_id IS NULL OR order_item_id IS NULL OR seller_id IS NULL OR commission_rate IS NULL OR commission_amount IS NULL) FROM co
  UNION ALL SELECT 'commissions', 'foreign_key', COUNT(*) FILTER (WHERE order_item_id NOT IN (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL) OR seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) FROM co
  UNION ALL SELECT 'reviews', 'primary_key', COUNT(*) FILTER (WHERE review_id IS NULL OR review_id IN (SELECT review_id FROM reviews GROUP BY 1 HAVING COUNT(*) > 1)) FROM rv
  UNION ALL SELECT 'reviews', 'not_null', COUNT(*) FILTER (WHERE review_id IS NULL OR product_id IS NULL OR customer_id IS NULL OR rating IS NULL OR review_date IS NULL) FROM rv
  UNION ALL SELECT 'reviews', 'range', COUNT(*) FILTER (WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5) FROM rv
  UNION ALL SELECT 'reviews', 'length', COUNT(*) FILTER (WHERE length(review_text) > 500) FROM rv
  UNION ALL SELECT 'reviews', 'foreign_key', COUNT(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) FROM rv
  UNION ALL SELECT 'item_returns', 'primary_key', COUNT(*) FILTER (WHERE return_id IS NULL OR return_id IN (SELECT return_id FROM item_returns GROUP BY 1 HAVING COUNT(*) > 1)) FROM rt
  UNION ALL SELECT 'item_returns', 'not_null', COUNT(*) FILTER (WHERE return_id IS NULL OR order_item_id IS NULL OR return_date IS NULL OR refund_amount IS NULL) FROM rt
  UNION ALL SELECT 'item_returns', 'length', COUNT(*) FILTER (WHERE length(return_reason) > 200) FROM rt
  UNION ALL SELECT 'item_returns', 'foreign_key', COUNT(*) FILTER (WHERE order_item_id NOT IN (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL)) FROM rt)
SELECT table_name, rule, violations FROM counts WHERE violations > 0
