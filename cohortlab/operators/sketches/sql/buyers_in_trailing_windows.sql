-- Purchases and exact distinct buyers of the 30, 90 and 365 days up to each day.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM purchases
)
SELECT day, length, count(order_id) AS purchases, count(DISTINCT customer_id) AS buyers
FROM (SELECT * FROM days, unnest([30, 90, 365]) lengths (length))
LEFT JOIN purchases ON order_date > day - length AND order_date <= day
GROUP BY ALL
