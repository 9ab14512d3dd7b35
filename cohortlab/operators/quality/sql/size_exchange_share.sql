-- Exchanges per order month and channel.
SELECT date_trunc('month', order_date)::DATE AS order_month, order_channel_id, count(*) AS orders,
       count(is_size_exchange) AS flagged_orders, count(*) FILTER (is_size_exchange = 1) AS exchanges,
       round((100 * exchanges / nullif(flagged_orders, 0))::DECIMAL(30, 9), 2)::DOUBLE AS exchange_share_pct,
       coalesce(sum(cogs) FILTER (is_size_exchange = 1), 0)::DOUBLE AS exchange_cogs
FROM shop_orders GROUP BY order_month, order_channel_id
