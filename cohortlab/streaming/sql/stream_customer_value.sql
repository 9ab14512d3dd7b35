-- Lifetime totals per buyer.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, min(order_date) AS first_purchase_date, max(order_date) AS last_purchase_date,
       count(*) AS purchases, count(*) FILTER (order_date > began) AS rebuys, sum(amount)::DOUBLE AS revenue,
       sum(profit)::DOUBLE AS margin
FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS began FROM purchases) GROUP BY customer_id
