-- One scorecard row per seller.
WITH s AS (SELECT DISTINCT * FROM sellers),
     oi AS (SELECT DISTINCT * FROM order_items),
     com AS (SELECT DISTINCT * FROM commissions),
     ret AS (SELECT DISTINCT * FROM item_returns),
     p AS (SELECT DISTINCT * FROM products),
     r AS (SELECT DISTINCT * FROM reviews),
     ids AS (SELECT seller_id, MIN(rating) AS listed_rating FROM s WHERE seller_id IS NOT NULL GROUP BY seller_id),
     ls AS (SELECT seller_id, COUNT(*) AS lines, SUM(line_total) AS gross FROM oi GROUP BY seller_id),
     cs AS (SELECT oi.seller_id, SUM(c.commission_amount) AS comm FROM oi JOIN com c ON c.order_item_id = oi.order_item_id GROUP BY oi.seller_id),
     rs AS (SELECT oi.seller_id, COUNT(*) AS return_rows FROM oi JOIN ret ON ret.order_item_id = oi.order_item_id GROUP BY oi.seller_id),
     rv AS (SELECT p.seller_id, AVG(CAST(r.rating AS DOUBLE)) AS avg_product_rating
            FROM p JOIN r ON r.product_id = p.product_id WHERE r.rating BETWEEN 1 AND 5 GROUP BY p.seller_id)
SELECT ids.seller_id, coalesce(ls.lines, 0) AS lines,
       CAST(coalesce(ls.gross, 0) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(coalesce(cs.comm, 0) AS DECIMAL(20,2)) AS commission_paid,
       coalesce(rs.return_rows, 0) AS return_rows,
       rv.avg_product_rating, ids.listed_rating
FROM ids LEFT JOIN ls ON ls.seller_id = ids.seller_id
LEFT JOIN cs ON cs.seller_id = ids.seller_id
LEFT JOIN rs ON rs.seller_id = ids.seller_id
LEFT JOIN rv ON rv.seller_id = ids.seller_id
