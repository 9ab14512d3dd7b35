-- Runs of purchases at most 90 days apart.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM purchases
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell_no FROM gaps
)
SELECT customer_id, min(order_date) AS spell_start, max(order_date) AS spell_end, count(*) AS purchases,
       sum(amount)::DOUBLE AS revenue, DATE '2026-12-31' - max(order_date) > 90 AS is_lapsed
FROM numbered GROUP BY customer_id, spell_no
