WITH purchase_days AS (
    SELECT DISTINCT customer_id, order_date::DATE AS day
    FROM shop_orders
    WHERE lower(trim(order_status, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'delivered'
      AND customer_id IS NOT NULL AND order_date::DATE <= DATE '2026-07-01'
),
waits AS (
    SELECT day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day FROM purchase_days
),
lengths AS (SELECT coalesce(next_day, DATE '2026-07-01') - day AS days, next_day IS NOT NULL AS ended FROM waits),
ends AS (
    SELECT days::INT AS days, count(*) AS repurchases,
           (SELECT count(*) FROM lengths l WHERE l.days >= lengths.days) AS at_risk
    FROM lengths WHERE ended GROUP BY days
)
SELECT days, at_risk, repurchases, product(1 - repurchases / at_risk) OVER (ORDER BY days) AS survival
FROM ends
