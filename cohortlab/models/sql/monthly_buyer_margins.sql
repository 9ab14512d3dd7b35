-- Margin per buyer and running month number.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, 12 * year(order_date) + month(order_date) AS month_no, sum(profit) AS margin
FROM purchases GROUP BY ALL
