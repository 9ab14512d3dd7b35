-- The number of order rows of each customer id.
SELECT customer_id, count(*) AS order_rows FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
