-- Orders before signup and returns before their order.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     c AS (SELECT DISTINCT * FROM customers),
     ret AS (SELECT DISTINCT * FROM item_returns),
     oi AS (SELECT DISTINCT * FROM order_items)
SELECT DISTINCT * FROM (
  SELECT 'order_before_signup' AS issue, o.order_id AS row_id, CAST(o.order_date AS DATE) AS event_date,
         c.signup_date AS reference_date
  FROM o JOIN c ON c.customer_id = o.customer_id WHERE CAST(o.order_date AS DATE) < c.signup_date
  UNION ALL
  SELECT 'return_before_order', ret.return_id, ret.return_date, CAST(o2.order_date AS DATE)
  FROM ret JOIN oi ON oi.order_item_id = ret.order_item_id JOIN shop_orders o2 ON o2.order_id = oi.order_id
  WHERE ret.return_date < CAST(o2.order_date AS DATE))
