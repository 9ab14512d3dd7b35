-- First orders per month and channel.
WITH firsts AS (
    SELECT * FROM shop_orders WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1
)
SELECT date_trunc('month', order_date)::DATE AS cohort_month, order_channel_id AS channel_id,
       count(*) AS new_customers,
       coalesce(sum(gross_revenue) FILTER (is_size_exchange = 0), 0)::DOUBLE AS first_order_revenue
FROM firsts GROUP BY ALL
