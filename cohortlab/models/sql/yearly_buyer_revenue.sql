-- The buyers known at the end of 2025, with their revenue in that year and the next.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, count(*) FILTER (year(order_date) <= 2025) AS past_purchases,
       sum(if(year(order_date) = 2025, amount, 0))::DOUBLE AS prior_year_revenue,
       sum(if(year(order_date) = 2026, amount, 0))::DOUBLE AS actual_revenue
FROM purchases GROUP BY customer_id HAVING past_purchases > 0
