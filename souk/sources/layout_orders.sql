-- Distinct orders with normalised status and payment and their day.
SELECT order_id, customer_id, order_date, lower(trim(order_status)) AS order_status,
       lower(trim(payment_method)) AS payment_method, total_amount, CAST(order_date AS DATE) AS order_day
FROM (SELECT DISTINCT * FROM shop_orders)
