-- Sales of paid-social customers by subtype, against the spend on that subtype.
WITH pairs AS (
    SELECT paid_social_subtype AS meta_bucket, order_date - first_order_date AS day_no, gross_revenue,
           (SELECT sum(spend) FROM social_spend WHERE campaign_type = paid_social_subtype) AS cost
    FROM shop_customers JOIN shop_orders USING (customer_id)
    WHERE is_size_exchange = 0 AND paid_social_subtype IN ('acquisition', 'buyer_file')
      AND acquisition_channel_id = (SELECT channel_id FROM marketing_channels WHERE channel_code = 'paid_social')
)
SELECT meta_bucket, cost::DOUBLE AS spend, count(*) AS orders,
       count(*) FILTER (day_no = 0) AS first_purchase_orders,
       count(*) FILTER (day_no > 0) AS existing_customer_orders, sum(gross_revenue)::DOUBLE AS revenue,
       round((revenue / nullif(cost, 0))::DECIMAL(30, 9), 2)::DOUBLE AS roas,
       round((100 * existing_customer_orders / count(*))::DECIMAL(30, 9), 1)::DOUBLE
           AS pct_orders_from_existing_customers
FROM pairs GROUP BY meta_bucket, cost
