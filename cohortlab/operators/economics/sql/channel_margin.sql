-- Totals over all pairs of a customer row and an order row, by channel name.
WITH valued AS (
    SELECT customer_id, if(is_size_exchange = 0, gross_revenue, 0) AS price, if(is_size_exchange = 0, cogs, 0) AS cost
    FROM shop_orders
)
SELECT channel_name AS acquisition_channel, count(DISTINCT customer_id) AS customers, count(*) AS orders,
       sum(price)::DOUBLE AS gross_revenue, sum(cost)::DOUBLE AS cogs,
       sum(price - cost)::DOUBLE AS gross_margin_dollars,
       round((100 * sum(price - cost) / nullif(sum(price), 0))::DECIMAL(30, 9), 1)::DOUBLE AS gross_margin_pct
FROM valued JOIN shop_customers USING (customer_id) JOIN marketing_channels ON channel_id = acquisition_channel_id
GROUP BY ALL
