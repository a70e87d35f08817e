-- Lines charged no commission, several, or the wrong amount.
WITH oi AS (SELECT DISTINCT * FROM order_items),
     com AS (SELECT DISTINCT * FROM commissions),
     c AS (SELECT order_item_id, COUNT(*) AS n, SUM(commission_amount) AS charged FROM com GROUP BY order_item_id),
     x AS (SELECT oi.order_item_id, oi.seller_id,
                  CAST(round(oi.line_total * CAST(0.12 AS DECIMAL(5,2)), 2) AS DECIMAL(10,2)) AS expected,
                  CAST(c.charged AS DECIMAL(20,2)) AS charged, coalesce(c.n, 0) AS commission_rows
           FROM oi LEFT JOIN c ON c.order_item_id = oi.order_item_id WHERE oi.line_total IS NOT NULL)
SELECT * FROM x WHERE commission_rows <> 1 OR charged IS NULL OR charged <> expected
