-- The ten customers of highest lifetime value, named.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     ids AS (SELECT customer_id, MIN(full_name) AS full_name FROM customers
             WHERE customer_id IS NOT NULL GROUP BY customer_id),
     v AS (SELECT customer_id, SUM(total_amount) AS s FROM o
           WHERE lower(trim(order_status)) = 'delivered' GROUP BY customer_id)
SELECT ids.customer_id, ids.full_name, CAST(coalesce(v.s, 0) AS DECIMAL(22,2)) AS lifetime_value
FROM ids LEFT JOIN v ON v.customer_id = ids.customer_id
ORDER BY lifetime_value DESC, ids.customer_id
LIMIT 10
