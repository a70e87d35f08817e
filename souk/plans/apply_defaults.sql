-- Rows whose missing stock or status the defaults fill.
SELECT 'products' AS table_name, 'stock_quantity' AS column_name, '0' AS default_value,
       COUNT(*) FILTER (WHERE stock_quantity IS NULL) AS rows_filled FROM products
UNION ALL
SELECT 'shop_orders', 'order_status', 'placed', COUNT(*) FILTER (WHERE order_status IS NULL) FROM shop_orders
