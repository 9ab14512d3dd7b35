-- Purchases and exact distinct buyers per period, by channel and over all channels.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
periods AS (
    SELECT *, date_trunc(nullif(grain, 'all'), order_date)::DATE AS period_start
    FROM purchases, unnest(['month', 'quarter', 'year', 'all']) grains (grain)
    WHERE order_channel_id IS NOT NULL
)
SELECT grain, period_start, order_channel_id, count(*) AS purchases, count(DISTINCT customer_id) AS buyers
FROM periods GROUP BY grain, period_start, ROLLUP (order_channel_id)
