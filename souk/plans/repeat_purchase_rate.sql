-- Buyers per month and how many bought in an earlier month.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     bm AS (SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS month FROM o
            WHERE lower(trim(order_status)) = 'delivered' AND order_date IS NOT NULL AND customer_id IS NOT NULL),
     f AS (SELECT customer_id, MIN(month) AS first_month FROM bm GROUP BY customer_id)
SELECT bm.month, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE bm.month > f.first_month) AS returning_buyers,
       CAST(COUNT(*) FILTER (WHERE bm.month > f.first_month) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM bm JOIN f ON f.customer_id = bm.customer_id GROUP BY bm.month
