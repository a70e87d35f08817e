-- Each order's line count and total from its distinct lines.
WITH oi AS (SELECT DISTINCT * FROM order_items)
SELECT order_id, COUNT(*) AS lines, CAST(SUM(line_total) AS DECIMAL(22,2)) AS total_amount
FROM oi WHERE order_id IS NOT NULL GROUP BY order_id
