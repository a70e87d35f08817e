-- Recency, frequency and monetary value per customer with delivered orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT customer_id, CAST(MAX(order_date) AS DATE) AS last_order_date,
       CAST(DATE '2026-07-01' - CAST(MAX(order_date) AS DATE) AS INTEGER) AS recency_days,
       COUNT(DISTINCT order_id) AS frequency,
       CAST(coalesce(SUM(total_amount), 0) AS DECIMAL(22,2)) AS monetary
FROM o WHERE lower(trim(order_status)) = 'delivered' AND order_date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY customer_id
