-- Customers of more than 90 days at each buyer-file drop.
SELECT drop_id, drop_date, customer_id, max(drop_date - first_order_date)::INT AS tenure_days
FROM mail_drops JOIN shop_customers ON drop_date - first_order_date > 90
WHERE audience_type = 'buyer_file' GROUP BY ALL
