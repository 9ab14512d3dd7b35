-- The first month by whose end a paid cohort has earned its spend.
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
paid AS (
    SELECT month_start AS cohort_month, channel_id, sum(spend) AS cost
    FROM channel_monthly_spend JOIN calendar_months USING (month_id) GROUP BY ALL HAVING sum(spend) > 0
),
history AS (
    SELECT *, date_diff('month', cohort_month, date_trunc('month', order_date)) AS age,
           sum(profit) OVER (PARTITION BY cohort_month, channel_id ORDER BY date_trunc('month', order_date)) AS so_far
    FROM origins JOIN purchases USING (customer_id) JOIN paid USING (cohort_month, channel_id)
    WHERE order_date BETWEEN first_order_date AND DATE '2026-12-31'
),
results AS (
    SELECT cohort_month, channel_id, sum(profit) FILTER (order_date = first_order_date) AS first_day,
           sum(profit) AS earned, min(age) FILTER (so_far >= cost)::INT AS payback_months
    FROM history GROUP BY ALL
)
SELECT cohort_month, channel_id, customers, cost::DOUBLE AS spend, cost / customers AS cac,
       (coalesce(first_day, 0) - cost) / customers AS first_day_net_per_customer,
       coalesce(earned, 0) / cost AS margin_to_spend, payback_months
FROM (SELECT cohort_month, channel_id, count(*) AS customers FROM origins GROUP BY ALL)
JOIN paid USING (cohort_month, channel_id) LEFT JOIN results USING (cohort_month, channel_id)
