-- Reviews with missing ids numbered after the largest id.
WITH m AS (SELECT coalesce(MAX(review_id), 0) AS mx FROM reviews)
SELECT review_id, product_id, customer_id, rating, review_text, review_date FROM reviews WHERE review_id IS NOT NULL
UNION ALL
SELECT m.mx + row_number() OVER (ORDER BY customer_id NULLS FIRST, product_id NULLS FIRST, review_date NULLS FIRST,
                                          rating NULLS FIRST, review_text NULLS FIRST),
       product_id, customer_id, rating, review_text, review_date
FROM reviews, m WHERE review_id IS NULL
