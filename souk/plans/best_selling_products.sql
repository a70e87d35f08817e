-- Ten products with most units sold.
WITH oi AS (SELECT DISTINCT * FROM order_items)
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_sold, CAST(SUM(line_total) AS DECIMAL(22,2)) AS revenue
FROM oi WHERE product_id IS NOT NULL GROUP BY product_id
ORDER BY units_sold DESC NULLS LAST, product_id LIMIT 10
