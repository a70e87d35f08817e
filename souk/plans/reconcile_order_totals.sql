-- Orders whose stored total is missing or differs from their lines.
WITH oi AS (SELECT DISTINCT * FROM order_items),
     o AS (SELECT DISTINCT order_id, total_amount FROM shop_orders),
     s AS (SELECT order_id, coalesce(SUM(line_total), 0) AS line_sum, COUNT(*) AS lines FROM oi GROUP BY order_id)
SELECT o.order_id, o.total_amount AS stored_total, CAST(coalesce(s.line_sum, 0) AS DECIMAL(22,2)) AS line_sum,
       coalesce(s.lines, 0) AS lines,
       CAST(o.total_amount - coalesce(s.line_sum, 0) AS DECIMAL(23,2)) AS difference
FROM o LEFT JOIN s ON s.order_id = o.order_id
WHERE o.total_amount IS NULL OR o.total_amount <> coalesce(s.line_sum, 0)
