-- Rebuys within each horizon, among the customers observed that long.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
origins AS (
    SELECT customer_id, first_order_date, date_trunc('month', first_order_date)::DATE AS cohort_month,
           acquisition_channel_id AS channel_id
    FROM shop_customers
    WHERE first_order_date IS NOT NULL AND acquisition_channel_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY first_order_date, acquisition_channel_id) = 1
),
waits AS (
    SELECT *, DATE '2026-12-31' - first_order_date AS observed,
           (SELECT min(order_date) FROM purchases p
            WHERE p.customer_id = o.customer_id AND order_date > o.first_order_date
              AND order_date <= DATE '2026-12-31') - first_order_date AS waited
    FROM origins o
)
SELECT cohort_month, channel_id, horizon_days, count(*) AS mature_customers,
       count(*) FILTER (waited <= horizon_days) AS rebuyers, rebuyers / mature_customers AS rebuy_rate
FROM waits JOIN (VALUES (30), (90), (180), (365)) horizons (horizon_days) ON observed >= horizon_days
GROUP BY cohort_month, channel_id, horizon_days
