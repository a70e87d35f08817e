-- Units sold over current stock for every product row.
WITH p AS (SELECT DISTINCT * FROM products),
     oi AS (SELECT DISTINCT * FROM order_items),
     u AS (SELECT product_id, SUM(quantity) AS units FROM oi GROUP BY product_id)
SELECT p.product_id, p.stock_quantity, CAST(coalesce(u.units, 0) AS BIGINT) AS units_sold,
       CASE WHEN p.stock_quantity = 0 OR p.stock_quantity IS NULL THEN NULL
            ELSE CAST(coalesce(u.units, 0) AS DOUBLE) / p.stock_quantity END AS turnover
FROM p LEFT JOIN u ON u.product_id = p.product_id
