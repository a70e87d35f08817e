WITH RECURSIVE
orders_by_month AS (
    SELECT order_id, strftime(min(order_date), '%Y-%m') AS month FROM shop_orders
    WHERE order_date IS NOT NULL GROUP BY order_id
),
lines AS (
    SELECT order_item_id, seller_id, month, line_total
    FROM (SELECT DISTINCT * FROM order_items) JOIN orders_by_month USING (order_id)
    WHERE seller_id IS NOT NULL
),
bookings AS (
    SELECT seller_id, month, coalesce(line_total, 0) AS amount FROM lines
    UNION ALL
    SELECT l.seller_id, month, -coalesce(commission_amount, 0)
    FROM lines l JOIN (SELECT DISTINCT * FROM commissions) c USING (order_item_id)
    UNION ALL
    SELECT seller_id, coalesce(strftime(return_date, '%Y-%m'), month), -coalesce(refund_amount, 0)
    FROM lines JOIN (SELECT DISTINCT * FROM item_returns) USING (order_item_id)
),
nets AS (
    SELECT seller_id, month, sum(amount) AS net, row_number() OVER (PARTITION BY seller_id ORDER BY month) AS n
    FROM bookings GROUP BY seller_id, month
),
settled AS (
    SELECT seller_id, month, n, net, greatest(net, 0) AS payout, greatest(-net, 0) AS debt FROM nets WHERE n = 1
    UNION ALL
    SELECT b.seller_id, b.month, b.n, b.net, greatest(b.net - s.debt, 0), greatest(s.debt - b.net, 0)
    FROM settled s JOIN nets b ON b.seller_id = s.seller_id AND b.n = s.n + 1
)
SELECT seller_id, month, net, payout, debt FROM settled
