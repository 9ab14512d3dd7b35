-- Rebuyers per first-order month and channel name.
WITH status AS (
    SELECT date_trunc('month', first_order_date)::DATE AS cohort_month, channel_name AS acquisition_channel,
           customer_id, min(first_order_date) AS began,
           bool_or(EXISTS (
               SELECT 1 FROM shop_orders sale
               WHERE sale.customer_id = person.customer_id AND is_size_exchange = 0
                 AND order_date > person.first_order_date
           )) AS rebought
    FROM shop_customers person JOIN marketing_channels ON channel_id = acquisition_channel_id
    GROUP BY cohort_month, acquisition_channel, customer_id
),
rates AS (
    SELECT cohort_month, acquisition_channel, count(*) AS customers, count(*) FILTER (rebought) AS rebuyers,
           round((100 * rebuyers / customers)::DECIMAL(30, 9), 1) AS rate
    FROM status GROUP BY cohort_month, acquisition_channel
)
SELECT * EXCLUDE (rate), rate::DOUBLE AS rebuy_rate_pct FROM rates
