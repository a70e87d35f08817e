-- The category report counting each line, review and return once.
WITH cat AS (SELECT DISTINCT * FROM categories),
     p AS (SELECT DISTINCT * FROM products),
     oi AS (SELECT DISTINCT * FROM order_items),
     r AS (SELECT DISTINCT * FROM reviews),
     ret AS (SELECT DISTINCT * FROM item_returns),
     cp AS (SELECT DISTINCT cat.category_id, cat.category_name, p.product_id
            FROM cat JOIN p ON p.category_id = cat.category_id),
     rev AS (SELECT cp.category_id, SUM(oi.line_total) AS revenue,
                    COUNT(DISTINCT oi.order_item_id) AS line_n
             FROM cp JOIN oi ON oi.product_id = cp.product_id GROUP BY cp.category_id),
     rat AS (SELECT cp.category_id, SUM(CAST(r.rating AS BIGINT)) AS rating_sum,
                    COUNT(r.rating) AS rating_n
             FROM cp JOIN r ON r.product_id = cp.product_id GROUP BY cp.category_id),
     rets AS (SELECT cp.category_id, COUNT(DISTINCT ret.return_id) AS return_n
              FROM cp JOIN oi ON oi.product_id = cp.product_id
              JOIN ret ON ret.order_item_id = oi.order_item_id GROUP BY cp.category_id),
     base AS (SELECT category_id, category_name, COUNT(DISTINCT product_id) AS num_products
              FROM cp GROUP BY category_id, category_name)
SELECT base.category_name, base.num_products,
       CAST(rev.revenue AS DECIMAL(22,2)) AS category_revenue,
       CASE WHEN coalesce(rat.rating_n, 0) = 0 THEN NULL ELSE
         CAST(sign(rat.rating_sum) * ((200 * abs(rat.rating_sum) + rat.rating_n) // (2 * rat.rating_n)) AS DECIMAL(20,0)) * 0.01
       END::DECIMAL(10,2) AS avg_rating,
       CASE WHEN coalesce(rev.line_n, 0) = 0 THEN NULL ELSE
         CAST((20000 * coalesce(rets.return_n, 0) + rev.line_n) // (2 * rev.line_n) AS DECIMAL(20,0)) * 0.01
       END::DECIMAL(10,2) AS return_rate_pct
FROM base
LEFT JOIN rev ON rev.category_id = base.category_id
LEFT JOIN rat ON rat.category_id = base.category_id
LEFT JOIN rets ON rets.category_id = base.category_id
ORDER BY rev.revenue DESC NULLS LAST, base.category_id
