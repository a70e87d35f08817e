-- Statuses and payment methods outside their values.
SELECT DISTINCT 'shop_orders' AS table_name, 'order_status' AS column_name, order_id AS row_id, order_status AS value
FROM shop_orders WHERE order_status IS NOT NULL
  AND lower(trim(order_status)) NOT IN ('placed', 'shipped', 'delivered', 'cancelled', 'returned')
UNION
SELECT DISTINCT 'shop_orders', 'payment_method', order_id, payment_method
FROM shop_orders WHERE payment_method IS NOT NULL
  AND lower(trim(payment_method)) NOT IN ('card', 'upi', 'netbanking', 'cod', 'wallet')
