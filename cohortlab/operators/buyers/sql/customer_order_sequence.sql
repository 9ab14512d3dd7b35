-- Each purchase within its buyer's history.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT order_id, customer_id, order_date, row_number() OVER history AS purchase_no,
       (order_date - lag(order_date) OVER history)::INT AS days_since_previous,
       lag(order_channel_id) OVER history AS previous_channel_id,
       (sum(amount) OVER history)::DOUBLE AS running_revenue,
       coalesce(sum(amount) OVER recent, 0)::DOUBLE AS revenue_prior_90d
FROM purchases
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id),
       recent AS (PARTITION BY customer_id ORDER BY order_date
                  RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
