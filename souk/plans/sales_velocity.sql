-- Units per day over the 90 days ending 2026-07-01, and days of stock left.
WITH oi AS (SELECT DISTINCT * FROM order_items),
     od AS (SELECT order_id, CAST(MIN(order_date) AS DATE) AS d FROM shop_orders
            WHERE order_date IS NOT NULL GROUP BY order_id),
     u AS (SELECT oi.product_id, CAST(SUM(oi.quantity) AS BIGINT) AS units
           FROM oi JOIN od ON od.order_id = oi.order_id
           WHERE od.d > DATE '2026-07-01' - INTERVAL 90 DAY AND od.d <= DATE '2026-07-01'
           GROUP BY oi.product_id),
     st AS (SELECT product_id, MIN(stock_quantity) AS stock_quantity FROM products GROUP BY product_id)
SELECT u.product_id, u.units, CAST(u.units AS DOUBLE) / 90 AS units_per_day, st.stock_quantity,
       CASE WHEN u.units = 0 OR u.units IS NULL OR st.stock_quantity IS NULL THEN NULL
            ELSE st.stock_quantity / (CAST(u.units AS DOUBLE) / 90) END AS days_of_stock
FROM u LEFT JOIN st ON st.product_id = u.product_id
