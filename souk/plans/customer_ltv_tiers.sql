-- Percentile tiers of lifetime value.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     ids AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
     v AS (SELECT customer_id, SUM(total_amount) AS s FROM o
           WHERE lower(trim(order_status)) = 'delivered' GROUP BY customer_id),
     ltv AS (SELECT ids.customer_id, CAST(coalesce(v.s, 0) AS DECIMAL(22,2)) AS lifetime_value
             FROM ids LEFT JOIN v ON v.customer_id = ids.customer_id),
     ranked AS (SELECT lifetime_value,
                       rank() OVER (ORDER BY lifetime_value) - 1 AS below,
                       count(*) OVER () AS n
                FROM ltv),
     tiered AS (SELECT lifetime_value,
                       CASE WHEN n > 1 AND below * 100 >= 80 * (n - 1) THEN 'High Value (top 20%)'
                            WHEN n > 1 AND below * 100 >= 40 * (n - 1) THEN 'Mid Value'
                            ELSE 'Low Value (bottom 40%)' END AS customer_tier
                FROM ranked),
     agg AS (SELECT customer_tier, COUNT(*) AS num_customers,
                    CAST(SUM(lifetime_value) * 100 AS HUGEINT) AS cents,
                    MIN(lifetime_value) AS min_ltv, MAX(lifetime_value) AS max_ltv
             FROM tiered GROUP BY customer_tier)
SELECT customer_tier, num_customers,
       (CAST(sign(cents) * ((2 * abs(cents) + num_customers) // (2 * num_customers)) AS DECIMAL(20,0)) * 0.01)::DECIMAL(22,2) AS avg_ltv,
       CAST(min_ltv AS DECIMAL(22,2)) AS min_ltv, CAST(max_ltv AS DECIMAL(22,2)) AS max_ltv
FROM agg
ORDER BY avg_ltv DESC, customer_tier
