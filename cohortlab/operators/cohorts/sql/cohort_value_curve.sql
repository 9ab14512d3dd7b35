-- Each cohort at each age in months, through December 2026.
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
ages AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, DATE '2026-12-01') + 1))::INT AS age_months
    FROM (SELECT cohort_month, channel_id, count(*) AS customers FROM origins GROUP BY ALL)
),
aged AS (
    SELECT *, date_diff('month', cohort_month, date_trunc('month', order_date)) AS age_months
    FROM origins JOIN purchases USING (customer_id)
),
cells AS (
    SELECT cohort_month, channel_id, age_months, customers, count(DISTINCT customer_id) AS active_customers,
           coalesce(sum(amount), 0) AS spent, coalesce(sum(profit), 0) AS earned
    FROM ages LEFT JOIN aged USING (cohort_month, channel_id, age_months) GROUP BY ALL
)
SELECT * EXCLUDE (spent, earned), active_customers / customers AS retention, spent::DOUBLE AS revenue,
       sum(spent) OVER so_far / customers AS cumulative_revenue_per_customer,
       sum(earned) OVER so_far / customers AS cumulative_margin_per_customer
FROM cells WINDOW so_far AS (PARTITION BY cohort_month, channel_id ORDER BY age_months)
