-- Each buyer's repeat days, span and age at the end of 2026.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, count(DISTINCT order_date) - 1 AS repeat_days,
       (max(order_date) - min(order_date)) / 7 AS span_weeks, (DATE '2026-12-31' - min(order_date)) / 7 AS age_weeks
FROM purchases WHERE order_date <= DATE '2026-12-31' GROUP BY customer_id
