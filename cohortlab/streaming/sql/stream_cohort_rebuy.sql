-- Rebuyers per cohort.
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
)
SELECT cohort_month, channel_id, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (order_date > first_order_date) AS rebuyers,
       round((100 * rebuyers / customers)::DECIMAL(30, 9), 1)::DOUBLE AS rebuy_rate_pct
FROM origins LEFT JOIN purchases USING (customer_id) GROUP BY cohort_month, channel_id
