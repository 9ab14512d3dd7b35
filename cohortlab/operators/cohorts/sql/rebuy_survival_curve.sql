-- The Kaplan-Meier curve of days to the first rebuy, per channel.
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
),
events AS (
    SELECT channel_id, waited::INT AS days_since_first, count(*) AS rebuys
    FROM waits WHERE waited IS NOT NULL GROUP BY ALL
),
risks AS (
    SELECT channel_id, days_since_first, count(*) AS at_risk, rebuys
    FROM events JOIN waits USING (channel_id)
    WHERE coalesce(waited, observed) >= days_since_first GROUP BY ALL
)
SELECT *, product(1 - rebuys / at_risk) OVER (PARTITION BY channel_id ORDER BY days_since_first) AS not_yet_rebought
FROM risks
