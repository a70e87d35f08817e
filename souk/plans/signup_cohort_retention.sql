-- Signup-month cohorts active with delivered orders k months later.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     su AS (SELECT customer_id, MIN(signup_date) AS s FROM customers
            WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING MIN(signup_date) IS NOT NULL),
     co AS (SELECT customer_id, year(s) * 12 + month(s) AS cm, strftime(s, '%Y-%m') AS cohort_month FROM su),
     sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM co GROUP BY 1),
     act AS (SELECT DISTINCT o.customer_id, co.cohort_month,
                    year(o.order_date) * 12 + month(o.order_date) - co.cm AS month_offset
             FROM o JOIN co ON co.customer_id = o.customer_id
             WHERE lower(trim(o.order_status)) = 'delivered' AND o.order_date IS NOT NULL)
SELECT act.cohort_month, CAST(month_offset AS INTEGER) AS month_offset, COUNT(*) AS active_customers,
       sizes.cohort_size, CAST(COUNT(*) AS DOUBLE) / sizes.cohort_size AS retention
FROM act JOIN sizes ON sizes.cohort_month = act.cohort_month
WHERE month_offset >= 0
GROUP BY act.cohort_month, month_offset, sizes.cohort_size
