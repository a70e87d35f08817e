-- References to parent rows that do not exist.
WITH r AS (
  SELECT 'products' AS table_name, 'seller_id' AS column_name, product_id AS row_id, seller_id AS value FROM products WHERE seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) UNION ALL
  SELECT 'products', 'category_id', product_id, category_id FROM products WHERE category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL) UNION ALL
  SELECT 'shop_orders', 'customer_id', order_id, customer_id FROM shop_orders WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) UNION ALL
  SELECT 'order_items', 'order_id', order_item_id, order_id FROM order_items WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) UNION ALL
  SELECT 'order_items', 'product_id', order_item_id, product_id FROM order_items WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) UNION ALL
  SELECT 'order_items', 'seller_id', order_item_id, seller_id FROM order_items WHERE seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) UNION ALL
  SELECT 'commissions', 'order_item_id', commission_id, order_item_id FROM commissions WHERE order_item_id NOT IN (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL) UNION ALL
  SELECT 'commissions', 'seller_id', commission_id, seller_id FROM commissions WHERE seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) UNION ALL
  SELECT 'reviews', 'product_id', review_id, product_id FROM reviews WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) UNION ALL
  SELECT 'reviews', 'customer_id', review_id, customer_id FROM reviews WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) UNION ALL
  SELECT 'item_returns', 'order_item_id', return_id, order_item_id FROM item_returns WHERE order_item_id NOT IN (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL))
SELECT DISTINCT table_name, column_name, row_id, value FROM r WHERE value IS NOT NULL
