-- Wide fact table of order lines.
WITH oi AS (SELECT DISTINCT * FROM order_items),
     o AS (SELECT DISTINCT * FROM shop_orders),
     com AS (SELECT DISTINCT * FROM commissions),
     ret AS (SELECT DISTINCT * FROM item_returns),
     c AS (SELECT order_item_id, SUM(commission_amount) AS amt FROM com GROUP BY order_item_id),
     r AS (SELECT order_item_id, COUNT(*) AS n, SUM(refund_amount) AS refund FROM ret GROUP BY order_item_id),
     pc AS (SELECT product_id, MIN(category_id) AS category_id FROM products GROUP BY product_id)
SELECT oi.order_item_id, oi.order_id, oi.product_id, oi.seller_id, oi.quantity, oi.line_total,
       o.customer_id, o.order_date, lower(trim(o.order_status)) AS order_status, pc.category_id,
       CAST(c.amt AS DECIMAL(20,2)) AS commission_amount, coalesce(r.n, 0) AS return_rows,
       CAST(r.refund AS DECIMAL(20,2)) AS refund_amount
FROM oi LEFT JOIN o ON o.order_id = oi.order_id
LEFT JOIN pc ON pc.product_id = oi.product_id
LEFT JOIN c ON c.order_item_id = oi.order_item_id
LEFT JOIN r ON r.order_item_id = oi.order_item_id
