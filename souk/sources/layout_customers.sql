-- Distinct customer rows.
SELECT DISTINCT * FROM customers
