-- The six hygiene counts.
WITH of_customers AS (
    SELECT count(DISTINCT customer_id) FILTER (id_rows > 1) AS duplicate_customers,
           count(*) - count(channel_id) AS customers_missing_channel_dim,
           count(*) - count(month_id) AS customers_missing_month_dim
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS id_rows FROM shop_customers)
    LEFT JOIN marketing_channels ON channel_id = acquisition_channel_id
    LEFT JOIN calendar_months ON month_id = acquisition_month_id
),
of_orders AS (
    SELECT count(*) FILTER (customer_id < 9000000000 AND is_known IS NULL) AS orphan_orders,
           round((100 * sum(is_size_exchange) / count(is_size_exchange))::DECIMAL(30, 9), 2)
               AS size_exchange_order_share_pct,
           count(*) - count(channel_id) AS orders_missing_channel_dim
    FROM shop_orders
    LEFT JOIN (SELECT DISTINCT customer_id, true AS is_known FROM shop_customers) USING (customer_id)
    LEFT JOIN marketing_channels ON channel_id = order_channel_id
)
SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM of_customers, of_orders)
UNPIVOT INCLUDE NULLS (issue_count FOR check_name IN (COLUMNS(*)))
