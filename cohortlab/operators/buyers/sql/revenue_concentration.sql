-- Buyers in percentiles of falling revenue.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
totals AS (SELECT customer_id, sum(amount) AS spent, sum(profit) AS earned FROM purchases GROUP BY ALL),
ranked AS (
    SELECT *, ceil(100 * row_number() OVER (ORDER BY spent DESC, customer_id) / count(*) OVER ())::INT AS percentile_no
    FROM totals
)
SELECT percentile_no, count(*) AS buyers, sum(spent)::DOUBLE AS revenue, sum(earned)::DOUBLE AS margin,
       min(spent)::DOUBLE AS lowest_revenue,
       sum(sum(spent)) OVER (ORDER BY percentile_no) / nullif(sum(sum(spent)) OVER (), 0) AS cumulative_revenue_share
FROM ranked GROUP BY percentile_no
