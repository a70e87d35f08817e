-- Lines, return rows, return rate and refunds per line seller.
WITH oi AS (SELECT DISTINCT * FROM order_items),
     ret AS (SELECT DISTINCT * FROM item_returns),
     l AS (SELECT seller_id, COUNT(*) AS lines FROM oi WHERE seller_id IS NOT NULL GROUP BY seller_id),
     r AS (SELECT oi.seller_id, COUNT(*) AS rr, SUM(ret.refund_amount) AS refund
           FROM oi JOIN ret ON ret.order_item_id = oi.order_item_id
           WHERE oi.seller_id IS NOT NULL GROUP BY oi.seller_id)
SELECT l.seller_id, l.lines, coalesce(r.rr, 0) AS return_rows,
       (CAST((20000 * coalesce(r.rr, 0) + l.lines) // (2 * l.lines) AS DECIMAL(20,0)) * 0.01)::DECIMAL(10,2) AS return_rate_pct,
       CAST(r.refund AS DECIMAL(20,2)) AS refund_total
FROM l LEFT JOIN r ON r.seller_id = l.seller_id
