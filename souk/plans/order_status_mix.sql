-- Orders per month and normalised status.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     c AS (SELECT strftime(order_date, '%Y-%m') AS month, lower(trim(order_status)) AS order_status, COUNT(*) AS orders
           FROM o WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT month, order_status, orders, CAST(orders AS DOUBLE) / SUM(orders) OVER (PARTITION BY month) AS share
FROM c
