-- Review ratings outside one to five.
SELECT DISTINCT 'reviews' AS table_name, 'rating' AS column_name, review_id AS row_id, CAST(rating AS INTEGER) AS value
FROM reviews WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5
