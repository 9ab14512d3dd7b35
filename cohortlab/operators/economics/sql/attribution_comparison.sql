-- Each purchase credited by first touch, by its own channel, and in even shares.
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
journeys AS (
    SELECT amount, channel_id AS first_channel, order_channel_id,
           list_distinct(list_append(list(DISTINCT order_channel_id) OVER so_far, channel_id)) AS touched
    FROM purchases JOIN origins USING (customer_id) WHERE order_channel_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date, order_id)
)
SELECT channel_id, sum(if(channel_id = first_channel, amount, 0))::DOUBLE AS first_touch_revenue,
       sum(if(channel_id = order_channel_id, amount, 0))::DOUBLE AS order_channel_revenue,
       sum(amount / len(touched)) AS shared_revenue
FROM (SELECT *, unnest(touched) AS channel_id FROM journeys) GROUP BY channel_id
