-- Returns and refunds per month of return.
WITH r AS (SELECT DISTINCT * FROM item_returns)
SELECT strftime(return_date, '%Y-%m') AS month, COUNT(*) AS returns,
       CAST(SUM(refund_amount) AS DECIMAL(20,2)) AS refund_total, COUNT(DISTINCT order_item_id) AS lines_returned
FROM r WHERE return_date IS NOT NULL GROUP BY 1
