-- Customer rows in every month and channel.
SELECT month_id, month_label, month_start, channel_id, channel_name,
       (SELECT count(*) FROM shop_customers
        WHERE acquisition_month_id = month_id AND acquisition_channel_id = channel_id) AS customers_acquired
FROM calendar_months, marketing_channels
