-- Distinct dated orders per day and channel code.
SELECT order_date, channel_code, count(*) AS orders, count(*) FILTER (is_size_exchange = 1) AS exchanges,
       coalesce(sum(gross_revenue) FILTER (is_size_exchange = 0), 0)::DOUBLE AS revenue,
       coalesce(sum(gross_revenue - cogs) FILTER (is_size_exchange = 0), 0)::DOUBLE AS margin
FROM (SELECT DISTINCT * FROM shop_orders WHERE order_date IS NOT NULL)
LEFT JOIN marketing_channels ON channel_id = order_channel_id
GROUP BY ALL
