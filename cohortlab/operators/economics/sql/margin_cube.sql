-- Purchases by month and both channels, with all subtotals.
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
placed AS (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month, channel_id AS acquisition_channel_id
    FROM purchases LEFT JOIN origins USING (customer_id)
)
SELECT grouping(order_month, acquisition_channel_id, order_channel_id)::INT AS total_level,
       order_month, acquisition_channel_id, order_channel_id, count(*) AS purchases,
       count(DISTINCT customer_id) AS buyers, sum(amount)::DOUBLE AS revenue, sum(profit)::DOUBLE AS margin
FROM placed GROUP BY CUBE (order_month, acquisition_channel_id, order_channel_id) HAVING count(*) > 0
