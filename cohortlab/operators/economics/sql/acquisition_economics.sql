-- Margin and spend per customer, for each invoice of each month and channel.
WITH earnings AS (
    SELECT acquisition_month_id AS month_id, acquisition_channel_id AS channel_id,
           count(DISTINCT customer_id) AS won,
           coalesce(sum(gross_revenue - cogs) FILTER (is_size_exchange = 0), 0) AS earned
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id) GROUP BY ALL
),
cells AS (
    SELECT grid.month_label, grid.channel_name, won, earned, coalesce(spend, 0) AS paid
    FROM (SELECT * FROM calendar_months, marketing_channels) grid
    LEFT JOIN earnings USING (month_id, channel_id)
    LEFT JOIN channel_monthly_spend USING (month_id, channel_id)
)
SELECT month_label, channel_name, coalesce(won, 0) AS customers_acquired,
       round((earned / won)::DECIMAL(30, 9), 2)::DOUBLE AS margin_per_customer,
       paid::DOUBLE AS marketing_spend,
       round((paid / won)::DECIMAL(30, 9), 2)::DOUBLE AS cac,
       round(((earned - paid) / won)::DECIMAL(30, 9), 2)::DOUBLE AS loss_at_acquisition_per_customer
FROM cells
