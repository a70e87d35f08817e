-- Monthly delivered revenue and the change from the previous listed month.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     m AS (SELECT strftime(order_date, '%Y-%m') AS month, SUM(total_amount) AS rev
           FROM o WHERE lower(trim(order_status)) = 'delivered' AND order_date IS NOT NULL
           GROUP BY 1),
     w AS (SELECT month, rev, lag(rev) OVER (ORDER BY month) AS prev FROM m),
     c AS (SELECT month, rev, CAST((rev - prev) * 100 AS HUGEINT) AS n, CAST(prev * 100 AS HUGEINT) AS d FROM w)
SELECT month, CAST(rev AS DECIMAL(22,2)) AS monthly_revenue,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL ELSE
         (CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(20,0)) * 0.01)
       END::DECIMAL(10,2) AS mom_pct_change
FROM c ORDER BY month
