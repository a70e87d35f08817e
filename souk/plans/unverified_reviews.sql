-- Reviews whose author never ordered the product.
WITH r AS (SELECT DISTINCT * FROM reviews),
     pur AS (SELECT DISTINCT o.customer_id, oi.product_id FROM order_items oi JOIN shop_orders o ON o.order_id = oi.order_id)
SELECT r.review_id, r.product_id, r.customer_id, r.rating, r.review_date
FROM r WHERE r.product_id IS NOT NULL AND r.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pur WHERE pur.customer_id = r.customer_id AND pur.product_id = r.product_id)
