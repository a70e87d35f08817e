-- Top three products by revenue in each category, ties kept.
WITH oi AS (SELECT DISTINCT * FROM order_items),
     p AS (SELECT DISTINCT * FROM products),
     rev AS (SELECT p.category_id, p.product_id, SUM(oi.line_total) AS revenue
             FROM oi JOIN p ON p.product_id = oi.product_id WHERE p.category_id IS NOT NULL
             GROUP BY p.category_id, p.product_id HAVING SUM(oi.line_total) IS NOT NULL),
     rk AS (SELECT *, rank() OVER (PARTITION BY category_id ORDER BY revenue DESC) AS rnk FROM rev)
SELECT category_id, product_id, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(rnk AS INTEGER) AS rank
FROM rk WHERE rnk <= 3
