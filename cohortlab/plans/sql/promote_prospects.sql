-- Customer rows for the mailed prospects who responded.
SELECT customer_id, order_date AS first_order_date,
       (SELECT channel_id FROM marketing_channels WHERE channel_code = 'direct_mail') AS acquisition_channel_id,
       month_id AS acquisition_month_id, 'direct_mail' AS acquisition_channel_code,
       NULL::VARCHAR AS paid_social_subtype, drop_id AS acquisition_utm_campaign
FROM mail_assignments JOIN shop_orders USING (customer_id) ANTI JOIN shop_customers USING (customer_id)
LEFT JOIN calendar_months ON month_start = date_trunc('month', order_date)
WHERE audience_type = 'prospect' AND is_mailed = 1 AND is_size_exchange = 0
  AND order_date - drop_date BETWEEN 0 AND 45
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, drop_date, drop_id) = 1
