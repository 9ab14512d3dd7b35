-- The known channels of each buyer's purchases, in order.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT list(channel_id ORDER BY order_date, order_id) AS path
FROM purchases JOIN marketing_channels ON channel_id = order_channel_id GROUP BY customer_id
