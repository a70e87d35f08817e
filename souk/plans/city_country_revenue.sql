-- The city dashboard with trimmed, lower-cased city and country.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     c AS (SELECT DISTINCT * FROM customers)
SELECT lower(trim(c.city)) AS city, lower(trim(c.country)) AS country, COUNT(*) AS delivered_orders,
       CAST(SUM(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM o JOIN c ON o.customer_id = c.customer_id
WHERE lower(trim(o.order_status)) = 'delivered' AND lower(trim(o.payment_method)) = 'cod'
  AND o.order_date BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2025-06-30 00:00:00'
GROUP BY 1, 2
