-- Seller count, top-ten share and Herfindahl index of gross revenue.
WITH oi AS (SELECT DISTINCT * FROM order_items),
     g AS (SELECT seller_id, SUM(line_total) AS gross FROM oi WHERE seller_id IS NOT NULL GROUP BY seller_id),
     t AS (SELECT SUM(gross) AS total, COUNT(*) AS sellers FROM g),
     top AS (SELECT SUM(gross) AS s FROM (SELECT gross FROM g WHERE gross IS NOT NULL ORDER BY gross DESC, seller_id LIMIT 10))
SELECT t.sellers,
       CASE WHEN t.total IS NULL OR t.total = 0 THEN NULL ELSE CAST(coalesce(top.s, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) END AS top_share,
       CASE WHEN t.total IS NULL OR t.total = 0 THEN NULL ELSE
         (SELECT SUM((CAST(gross AS DOUBLE) / CAST(t.total AS DOUBLE)) ^ 2) FROM g) END AS hhi
FROM t, top
