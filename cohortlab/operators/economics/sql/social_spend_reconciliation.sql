-- The platform's monthly figures beside the books and the orders.
WITH social AS (SELECT channel_id FROM marketing_channels WHERE channel_code = 'paid_social'),
figures AS (
    SELECT month_id, month_label,
           (SELECT coalesce(sum(spend), 0) FROM social_spend
            WHERE spend_date BETWEEN month_start AND month_end) AS reported,
           (SELECT coalesce(sum(platform_reported_purchases), 0)::BIGINT FROM social_spend
            WHERE spend_date BETWEEN month_start AND month_end) AS platform_purchases,
           (SELECT coalesce(sum(spend), 0) FROM channel_monthly_spend s JOIN social USING (channel_id)
            WHERE s.month_id = m.month_id) AS booked,
           (SELECT count(DISTINCT order_id) FROM shop_orders JOIN social ON channel_id = order_channel_id
            WHERE is_size_exchange = 0 AND order_date BETWEEN month_start AND month_end) AS warehouse_orders
    FROM calendar_months m
)
SELECT month_id, month_label, reported::DOUBLE AS platform_spend, booked::DOUBLE AS booked_spend,
       (reported - booked)::DOUBLE AS spend_gap,
       if(100 * abs(reported - booked) <= abs(booked), 'match', 'mismatch') AS spend_status,
       platform_purchases, warehouse_orders, platform_purchases / nullif(warehouse_orders, 0) AS claim_ratio
FROM figures
