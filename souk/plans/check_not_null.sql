-- Required columns that are null.
WITH v AS (
  SELECT 'categories' AS table_name, 'category_id' AS column_name, category_id AS row_id FROM categories WHERE category_id IS NULL UNION ALL
  SELECT 'categories', 'category_name', category_id FROM categories WHERE category_name IS NULL UNION ALL
  SELECT 'customers', 'customer_id', customer_id FROM customers WHERE customer_id IS NULL UNION ALL
  SELECT 'customers', 'full_name', customer_id FROM customers WHERE full_name IS NULL UNION ALL
  SELECT 'customers', 'email', customer_id FROM customers WHERE email IS NULL UNION ALL
  SELECT 'customers', 'signup_date', customer_id FROM customers WHERE signup_date IS NULL UNION ALL
  SELECT 'sellers', 'seller_id', seller_id FROM sellers WHERE seller_id IS NULL UNION ALL
  SELECT 'sellers', 'business_name', seller_id FROM sellers WHERE business_name IS NULL UNION ALL
  SELECT 'sellers', 'email', seller_id FROM sellers WHERE email IS NULL UNION ALL
  SELECT 'sellers', 'joined_date', seller_id FROM sellers WHERE joined_date IS NULL UNION ALL
  SELECT 'products', 'product_id', product_id FROM products WHERE product_id IS NULL UNION ALL
  SELECT 'products', 'seller_id', product_id FROM products WHERE seller_id IS NULL UNION ALL
  SELECT 'products', 'category_id', product_id FROM products WHERE category_id IS NULL UNION ALL
  SELECT 'products', 'product_name', product_id FROM products WHERE product_name IS NULL UNION ALL
  SELECT 'products', 'price', product_id FROM products WHERE price IS NULL UNION ALL
  SELECT 'products', 'stock_quantity', product_id FROM products WHERE stock_quantity IS NULL UNION ALL
  SELECT 'products', 'created_at', product_id FROM products WHERE created_at IS NULL UNION ALL
  SELECT 'shop_orders', 'order_id', order_id FROM shop_orders WHERE order_id IS NULL UNION ALL
  SELECT 'shop_orders', 'customer_id', order_id FROM shop_orders WHERE customer_id IS NULL UNION ALL
  SELECT 'shop_orders', 'order_date', order_id FROM shop_orders WHERE order_date IS NULL UNION ALL
  SELECT 'shop_orders', 'order_status', order_id FROM shop_orders WHERE order_status IS NULL UNION ALL
  SELECT 'shop_orders', 'payment_method', order_id FROM shop_orders WHERE payment_method IS NULL UNION ALL
  SELECT 'shop_orders', 'total_amount', order_id FROM shop_orders WHERE total_amount IS NULL UNION ALL
  SELECT 'order_items', 'order_item_id', order_item_id FROM order_items WHERE order_item_id IS NULL UNION ALL
  SELECT 'order_items', 'order_id', order_item_id FROM order_items WHERE order_id IS NULL UNION ALL
  SELECT 'order_items', 'product_id', order_item_id FROM order_items WHERE product_id IS NULL UNION ALL
  SELECT 'order_items', 'seller_id', order_item_id FROM order_items WHERE seller_id IS NULL UNION ALL
  SELECT 'order_items', 'quantity', order_item_id FROM order_items WHERE quantity IS NULL UNION ALL
  SELECT 'order_items', 'unit_price', order_item_id FROM order_items WHERE unit_price IS NULL UNION ALL
  SELECT 'order_items', 'line_total', order_item_id FROM order_items WHERE line_total IS NULL UNION ALL
  SELECT 'commissions', 'commission_id', commission_id FROM commissions WHERE commission_id IS NULL UNION ALL
  SELECT 'commissions', 'order_item_id', commission_id FROM commissions WHERE order_item_id IS NULL UNION ALL
  SELECT 'commissions', 'seller_id', commission_id FROM commissions WHERE seller_id IS NULL UNION ALL
  SELECT 'commissions', 'commission_rate', commission_id FROM commissions WHERE commission_rate IS NULL UNION ALL
  SELECT 'commissions', 'commission_amount', commission_id FROM commissions WHERE commission_amount IS NULL UNION ALL
  SELECT 'reviews', 'review_id', review_id FROM reviews WHERE review_id IS NULL UNION ALL
  SELECT 'reviews', 'product_id', review_id FROM reviews WHERE product_id IS NULL UNION ALL
  SELECT 'reviews', 'customer_id', review_id FROM reviews WHERE customer_id IS NULL UNION ALL
  SELECT 'reviews', 'rating', review_id FROM reviews WHERE rating IS NULL UNION ALL
  SELECT 'reviews', 'review_date', review_id FROM reviews WHERE review_date IS NULL UNION ALL
  SELECT 'item_returns', 'return_id', return_id FROM item_returns WHERE return_id IS NULL UNION ALL
  SELECT 'item_returns', 'order_item_id', return_id FROM item_returns WHERE order_item_id IS NULL UNION ALL
  SELECT 'item_returns', 'return_date', return_id FROM item_returns WHERE return_date IS NULL UNION ALL
  SELECT 'item_returns', 'refund_amount', return_id FROM item_returns WHERE refund_amount IS NULL)
SELECT DISTINCT table_name, column_name, row_id FROM v
