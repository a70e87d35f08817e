-- Daily delivered revenue with trailing 7- and 30-day totals.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     d AS (SELECT CAST(order_date AS DATE) AS day, CAST(coalesce(SUM(total_amount), 0) AS DECIMAL(22,2)) AS revenue
           FROM o WHERE lower(trim(order_status)) = 'delivered' AND order_date IS NOT NULL GROUP BY 1)
SELECT a.day, a.revenue,
       (SELECT CAST(SUM(b.revenue) AS DECIMAL(22,2)) FROM d b WHERE b.day > a.day - 7 AND b.day <= a.day) AS revenue_7d,
       (SELECT CAST(SUM(b.revenue) AS DECIMAL(22,2)) FROM d b WHERE b.day > a.day - 30 AND b.day <= a.day) AS revenue_30d
FROM d a
