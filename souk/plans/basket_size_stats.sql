-- Basket sizes per month.
WITH oi AS (SELECT DISTINCT * FROM order_items),
     om AS (SELECT order_id, strftime(MIN(order_date), '%Y-%m') AS month FROM shop_orders
            WHERE order_date IS NOT NULL GROUP BY order_id),
     b AS (SELECT order_id, COUNT(*) AS lines, SUM(quantity) AS units, coalesce(SUM(line_total), 0) AS value
           FROM oi WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT om.month, COUNT(*) AS orders, AVG(CAST(b.lines AS DOUBLE)) AS avg_lines,
       AVG(CAST(b.units AS DOUBLE)) AS avg_units, AVG(CAST(b.value AS DOUBLE)) AS avg_value,
       MAX(b.lines) AS max_lines
FROM b JOIN om ON om.order_id = b.order_id GROUP BY om.month
