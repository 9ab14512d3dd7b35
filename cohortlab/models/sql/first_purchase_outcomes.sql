-- The new buyers of the first half of 2026, with whether they bought again within 180 days.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, began, (sum(amount) FILTER (order_date = began))::DOUBLE AS first_day_revenue,
       bool_or(order_date - began BETWEEN 1 AND 180)::INT AS rebought
FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS began FROM purchases)
WHERE began BETWEEN DATE '2026-01-01' AND DATE '2026-06-30' GROUP BY ALL
