-- Means of per-customer totals by stored month and channel name.
WITH pairs AS (SELECT *, is_size_exchange = 0 AS is_sale FROM shop_customers JOIN shop_orders USING (customer_id)),
lifetimes AS (
    SELECT customer_id, sum(if(is_sale, gross_revenue, 0)) AS spent, count(if(is_sale, 1, NULL)) AS sales,
           bool_or(is_sale AND order_date > first_order_date) AS rebought
    FROM pairs GROUP BY customer_id
)
SELECT month_label AS cohort_month, month_start, channel_name AS acquisition_channel, count(*) AS customers,
       round((sum(spent) / count(spent))::DECIMAL(30, 9), 2)::DOUBLE AS avg_ltv,
       round((sum(sales) / count(sales))::DECIMAL(30, 9), 2)::DOUBLE AS avg_orders,
       round((100 * count(*) FILTER (rebought) / count(*))::DECIMAL(30, 9), 1)::DOUBLE AS pct_rebuy
FROM shop_customers
LEFT JOIN lifetimes USING (customer_id)
JOIN calendar_months ON month_id = acquisition_month_id
JOIN marketing_channels ON channel_id = acquisition_channel_id
GROUP BY ALL
