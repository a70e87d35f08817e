-- Lines priced from the catalogue.
WITH oi AS (SELECT DISTINCT * FROM order_items), p AS (SELECT DISTINCT * FROM products)
SELECT oi.order_item_id, oi.order_id, oi.product_id, p.seller_id, oi.quantity, p.price AS unit_price,
       CAST(p.price * oi.quantity AS DECIMAL(12,2)) AS line_total
FROM oi JOIN p ON p.product_id = oi.product_id
