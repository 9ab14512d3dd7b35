-- The orders with the winning update of each applied.
WITH winners AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT DISTINCT *, NULL::BIGINT AS last_update_id FROM shop_orders ANTI JOIN winners USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, order_date, gross_revenue, cogs, is_size_exchange, order_channel_id, update_id
    FROM winners WHERE is_cancelled <> 1
)
SELECT * FROM merged
