-- Review count, valid-rating average and low-rating share per product.
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT product_id, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS rated,
       AVG(CAST(rating AS DOUBLE)) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating,
       CASE WHEN COUNT(*) FILTER (WHERE rating BETWEEN 1 AND 5) = 0 THEN NULL ELSE
         CAST(COUNT(*) FILTER (WHERE rating BETWEEN 1 AND 2) AS DOUBLE) / COUNT(*) FILTER (WHERE rating BETWEEN 1 AND 5) END AS low_share
FROM r WHERE product_id IS NOT NULL GROUP BY product_id
