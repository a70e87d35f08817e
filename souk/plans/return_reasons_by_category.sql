-- Returns and refunds per category and normalised reason.
WITH ret AS (SELECT DISTINCT * FROM item_returns),
     oi AS (SELECT DISTINCT * FROM order_items),
     p AS (SELECT DISTINCT * FROM products)
SELECT p.category_id, lower(trim(ret.return_reason)) AS reason, COUNT(*) AS returns,
       CAST(SUM(ret.refund_amount) AS DECIMAL(20,2)) AS refund_total
FROM ret JOIN oi ON oi.order_item_id = ret.order_item_id JOIN p ON p.product_id = oi.product_id
GROUP BY 1, 2
