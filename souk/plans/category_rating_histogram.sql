-- Valid review ratings per category.
WITH r AS (SELECT DISTINCT * FROM reviews),
     p AS (SELECT DISTINCT * FROM products),
     c AS (SELECT p.category_id, r.rating, COUNT(*) AS reviews
           FROM r JOIN p ON p.product_id = r.product_id WHERE r.rating BETWEEN 1 AND 5 GROUP BY 1, 2)
SELECT category_id, CAST(rating AS TINYINT) AS rating, reviews,
       CAST(reviews AS DOUBLE) / SUM(reviews) OVER (PARTITION BY category_id) AS share
FROM c
