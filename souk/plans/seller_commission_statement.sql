-- Monthly statement per seller by order month.
WITH oi AS (SELECT DISTINCT * FROM order_items),
     com AS (SELECT DISTINCT * FROM commissions),
     c AS (SELECT order_item_id, SUM(commission_amount) AS charged FROM com GROUP BY order_item_id),
     om AS (SELECT order_id, strftime(MIN(order_date), '%Y-%m') AS month FROM shop_orders
            WHERE order_date IS NOT NULL GROUP BY order_id),
     a AS (SELECT oi.seller_id, om.month, COUNT(*) AS lines,
                  CAST(coalesce(SUM(oi.line_total), 0) AS DECIMAL(22,2)) AS gross_revenue,
                  CAST(coalesce(SUM(c.charged), 0) AS DECIMAL(20,2)) AS commission
           FROM oi JOIN om ON om.order_id = oi.order_id LEFT JOIN c ON c.order_item_id = oi.order_item_id
           GROUP BY oi.seller_id, om.month)
SELECT seller_id, month, lines, gross_revenue, commission,
       CAST(gross_revenue - commission AS DECIMAL(23,2)) AS net_revenue
FROM a
