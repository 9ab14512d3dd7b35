-- Cohort totals rebuilt from the fully updated orders.
WITH origins AS (
    SELECT customer_id, first_order_date, date_trunc('month', first_order_date)::DATE AS cohort_month,
           acquisition_channel_id AS channel_id
    FROM shop_customers
    WHERE first_order_date IS NOT NULL AND acquisition_channel_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY first_order_date, acquisition_channel_id) = 1
),
winners AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT DISTINCT *, NULL::BIGINT AS last_update_id FROM shop_orders ANTI JOIN winners USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, order_date, gross_revenue, cogs, is_size_exchange, order_channel_id, update_id
    FROM winners WHERE is_cancelled <> 1
)
SELECT cohort_month, channel_id, count(DISTINCT customer_id) AS customers, count(order_id) AS orders,
       count(DISTINCT sale.customer_id) AS buyers, coalesce(sum(gross_revenue), 0)::DOUBLE AS revenue,
       coalesce(sum(gross_revenue - cogs), 0)::DOUBLE AS margin
FROM origins LEFT JOIN (SELECT * FROM merged WHERE is_size_exchange = 0) sale USING (customer_id)
GROUP BY ALL
