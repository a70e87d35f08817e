-- Orders per month whose lines come from two or more sellers.
WITH oi AS (SELECT DISTINCT * FROM order_items),
     om AS (SELECT order_id, strftime(MIN(order_date), '%Y-%m') AS month FROM shop_orders
            WHERE order_date IS NOT NULL GROUP BY order_id),
     s AS (SELECT order_id, COUNT(DISTINCT seller_id) AS sellers FROM oi WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT om.month, COUNT(*) AS orders, COUNT(*) FILTER (WHERE s.sellers >= 2) AS multi_seller_orders,
       CAST(COUNT(*) FILTER (WHERE s.sellers >= 2) AS DOUBLE) / COUNT(*) AS share
FROM s JOIN om ON om.order_id = s.order_id GROUP BY om.month
