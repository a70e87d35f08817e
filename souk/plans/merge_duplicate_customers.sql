WITH RECURSIVE
emails AS (
    SELECT DISTINCT customer_id, lower(trim(email, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS email
    FROM customers
),
links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
    FROM emails a JOIN emails b USING (email)
    WHERE email <> ''
),
reached AS (
    SELECT DISTINCT customer_id AS a, customer_id AS b FROM customers
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
),
persons AS (SELECT a AS customer_id, min(b) AS person_id, count(*) AS accounts FROM reached GROUP BY a)
SELECT
    customer_id, person_id, accounts,
    coalesce(o.n, 0) AS orders, coalesce(r.n, 0) AS reviews
FROM persons
LEFT JOIN (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY ALL) o USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM reviews) GROUP BY ALL) r USING (customer_id)
