-- Lifetime value of every customer id: its distinct delivered order totals.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     ids AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
     v AS (SELECT customer_id, SUM(total_amount) AS s FROM o
           WHERE lower(trim(order_status)) = 'delivered' GROUP BY customer_id)
SELECT ids.customer_id, CAST(coalesce(v.s, 0) AS DECIMAL(22,2)) AS lifetime_value
FROM ids LEFT JOIN v ON v.customer_id = ids.customer_id
