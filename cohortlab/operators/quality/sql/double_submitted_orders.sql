-- Purchases that differ only in their order id.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT min(order_id) AS first_order_id, max(order_id) AS last_order_id, customer_id, order_date, order_channel_id,
       count(*) AS orders, amount::DOUBLE AS gross_revenue, (sum(amount) - amount)::DOUBLE AS surplus_revenue
FROM purchases WHERE purchases.gross_revenue IS NOT NULL
GROUP BY customer_id, order_date, order_channel_id, amount, cogs HAVING count(*) > 1
