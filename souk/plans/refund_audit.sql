-- Lines refunded more than their total.
WITH oi AS (SELECT DISTINCT * FROM order_items),
     r AS (SELECT DISTINCT * FROM item_returns),
     s AS (SELECT order_item_id, COUNT(*) AS n, SUM(refund_amount) AS total_refund FROM r GROUP BY order_item_id)
SELECT oi.order_item_id, oi.line_total, CAST(s.total_refund AS DECIMAL(20,2)) AS total_refund,
       s.n AS return_rows, CAST(s.total_refund - oi.line_total AS DECIMAL(23,2)) AS excess
FROM oi JOIN s ON s.order_item_id = oi.order_item_id
WHERE oi.line_total IS NOT NULL AND s.total_refund > oi.line_total
