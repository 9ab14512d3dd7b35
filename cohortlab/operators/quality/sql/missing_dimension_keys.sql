-- Records whose channel or month is in no dimension row.
WITH missing AS (
    SELECT 'customers_missing_channel_dim' AS check_name, customer_id AS record_id,
           acquisition_channel_id AS missing_key
    FROM shop_customers ANTI JOIN marketing_channels ON channel_id = acquisition_channel_id
    UNION ALL
    SELECT 'orders_missing_channel_dim', order_id, order_channel_id
    FROM shop_orders ANTI JOIN marketing_channels ON channel_id = order_channel_id
    UNION ALL
    SELECT 'customers_missing_month_dim', customer_id, acquisition_month_id
    FROM shop_customers ANTI JOIN calendar_months ON month_id = acquisition_month_id
)
SELECT *, count(*) AS row_count FROM missing GROUP BY ALL
