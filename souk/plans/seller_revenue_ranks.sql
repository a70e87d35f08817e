-- Sellers ranked by net revenue (lines joined with commissions).
WITH oi AS (SELECT DISTINCT * FROM order_items),
     com AS (SELECT DISTINCT * FROM commissions),
     net AS (SELECT oi.seller_id, CAST(SUM(oi.line_total) - SUM(c.commission_amount) AS DECIMAL(23,2)) AS net_seller_revenue
             FROM oi JOIN com c ON c.order_item_id = oi.order_item_id GROUP BY oi.seller_id)
SELECT seller_id, net_seller_revenue,
       CAST(row_number() OVER (ORDER BY net_seller_revenue DESC NULLS LAST, seller_id) AS INTEGER) AS row_number,
       CAST(rank() OVER (ORDER BY net_seller_revenue DESC NULLS LAST) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (ORDER BY net_seller_revenue DESC NULLS LAST) AS INTEGER) AS dense_rank
FROM net
