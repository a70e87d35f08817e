-- Return rows per line for every product that sold.
WITH oi AS (SELECT DISTINCT * FROM order_items),
     ret AS (SELECT DISTINCT * FROM item_returns),
     l AS (SELECT product_id, COUNT(*) AS lines FROM oi WHERE product_id IS NOT NULL GROUP BY product_id),
     r AS (SELECT oi.product_id, COUNT(*) AS rr FROM oi JOIN ret ON ret.order_item_id = oi.order_item_id GROUP BY oi.product_id)
SELECT l.product_id, l.lines, coalesce(r.rr, 0) AS return_rows,
       (CAST((20000 * coalesce(r.rr, 0) + l.lines) // (2 * l.lines) AS DECIMAL(20,0)) * 0.01)::DECIMAL(10,2) AS return_rate_pct
FROM l LEFT JOIN r ON r.product_id = l.product_id
