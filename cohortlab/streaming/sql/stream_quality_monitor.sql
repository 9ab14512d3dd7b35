-- Suspect updates in each seven-day window.
WITH windowed AS (
    SELECT DISTINCT *, received_at::DATE - days_in::INT AS window_start FROM order_updates, range(7) days (days_in)
)
SELECT window_start, count(*) AS updates,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_updates,
       count(*) FILTER (customer_id < 9000000000 AND is_known IS NULL) AS orphan_updates,
       count(*) - count(channel_id) AS unknown_channel_updates, count(*) - count(cogs) AS missing_cogs_updates,
       avg(is_size_exchange) AS exchange_share
FROM windowed
LEFT JOIN (SELECT DISTINCT customer_id, true AS is_known FROM shop_customers) USING (customer_id)
LEFT JOIN marketing_channels ON channel_id = order_channel_id
GROUP BY window_start
