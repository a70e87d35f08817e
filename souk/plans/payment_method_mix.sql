-- Orders and value per month and payment method.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     c AS (SELECT strftime(order_date, '%Y-%m') AS month, lower(trim(payment_method)) AS payment_method,
                  COUNT(*) AS orders, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS order_value
           FROM o WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT month, payment_method, orders, order_value,
       CAST(orders AS DOUBLE) / SUM(orders) OVER (PARTITION BY month) AS order_share
FROM c
