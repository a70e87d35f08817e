-- Keys held by two or more rows, and null keys, per table.
WITH k AS (
  SELECT 'categories' AS table_name, 'category_id' AS column_name, category_id AS row_id FROM categories UNION ALL
  SELECT 'customers', 'customer_id', customer_id FROM customers UNION ALL
  SELECT 'sellers', 'seller_id', seller_id FROM sellers UNION ALL
  SELECT 'products', 'product_id', product_id FROM products UNION ALL
  SELECT 'shop_orders', 'order_id', order_id FROM shop_orders UNION ALL
  SELECT 'order_items', 'order_item_id', order_item_id FROM order_items UNION ALL
  SELECT 'commissions', 'commission_id', commission_id FROM commissions UNION ALL
  SELECT 'reviews', 'review_id', review_id FROM reviews UNION ALL
  SELECT 'item_returns', 'return_id', return_id FROM item_returns)
SELECT table_name, column_name, row_id, COUNT(*) AS row_count FROM k
GROUP BY table_name, column_name, row_id HAVING COUNT(*) >= 2 OR row_id IS NULL
