-- Monthly delivered revenue per category with month-over-month change.
WITH oi AS (SELECT DISTINCT * FROM order_items),
     pc AS (SELECT DISTINCT product_id, category_id FROM products WHERE category_id IS NOT NULL),
     om AS (SELECT order_id, strftime(MIN(order_date), '%Y-%m') AS month FROM shop_orders
            WHERE lower(trim(order_status)) = 'delivered' AND order_date IS NOT NULL GROUP BY order_id),
     m AS (SELECT pc.category_id, om.month, SUM(oi.line_total) AS rev
           FROM oi JOIN om ON om.order_id = oi.order_id JOIN pc ON pc.product_id = oi.product_id
           GROUP BY pc.category_id, om.month),
     w AS (SELECT *, lag(rev) OVER (PARTITION BY category_id ORDER BY month) AS prev FROM m),
     c AS (SELECT *, CAST((rev - prev) * 100 AS HUGEINT) AS n, CAST(prev * 100 AS HUGEINT) AS d FROM w)
SELECT category_id, month, CAST(rev AS DECIMAL(22,2)) AS revenue,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL ELSE
         (CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(20,0)) * 0.01)
       END::DECIMAL(10,2) AS mom_pct_change
FROM c
