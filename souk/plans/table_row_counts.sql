-- Rows per store table and the grand total.
WITH c AS (
  SELECT 'categories' AS table_name, COUNT(*) AS row_count FROM categories UNION ALL
  SELECT 'customers', COUNT(*) FROM customers UNION ALL
  SELECT 'sellers', COUNT(*) FROM sellers UNION ALL
  SELECT 'products', COUNT(*) FROM products UNION ALL
  SELECT 'shop_orders', COUNT(*) FROM shop_orders UNION ALL
  SELECT 'order_items', COUNT(*) FROM order_items UNION ALL
  SELECT 'commissions', COUNT(*) FROM commissions UNION ALL
  SELECT 'reviews', COUNT(*) FROM reviews UNION ALL
  SELECT 'item_returns', COUNT(*) FROM item_returns)
SELECT table_name, row_count FROM c UNION ALL SELECT 'total', CAST(SUM(row_count) AS BIGINT) FROM c
