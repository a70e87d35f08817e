-- Revenue per value tier, its share and its multiple of the low tier.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     ids AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
     v AS (SELECT customer_id, SUM(total_amount) AS s FROM o
           WHERE lower(trim(order_status)) = 'delivered' GROUP BY customer_id),
     ltv AS (SELECT CAST(coalesce(v.s, 0) AS DECIMAL(22,2)) AS lifetime_value
             FROM ids LEFT JOIN v ON v.customer_id = ids.customer_id),
     ranked AS (SELECT lifetime_value, rank() OVER (ORDER BY lifetime_value) - 1 AS below,
                       count(*) OVER () AS n FROM ltv),
     tiered AS (SELECT lifetime_value,
                       CASE WHEN n > 1 AND below * 100 >= 80 * (n - 1) THEN 'High Value (top 20%)'
                            WHEN n > 1 AND below * 100 >= 40 * (n - 1) THEN 'Mid Value'
                            ELSE 'Low Value (bottom 40%)' END AS customer_tier FROM ranked),
     agg AS (SELECT customer_tier, CAST(SUM(lifetime_value) AS DECIMAL(22,2)) AS revenue
             FROM tiered GROUP BY customer_tier)
SELECT customer_tier, revenue,
       CASE WHEN SUM(revenue) OVER () = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share,
       CASE WHEN max(CASE WHEN customer_tier = 'Low Value (bottom 40%)' THEN revenue END) OVER () = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(max(CASE WHEN customer_tier = 'Low Value (bottom 40%)' THEN revenue END) OVER () AS DOUBLE) END AS multiple_of_low
FROM agg
