-- Customer rows and their date range per channel.
SELECT channel_id, channel_name, channel_code, coalesce(n, 0) AS customers_acquired,
       earliest_acquisition, latest_acquisition
FROM marketing_channels
LEFT JOIN (
    SELECT acquisition_channel_id AS channel_id, count(*) AS n,
           min(first_order_date) AS earliest_acquisition, max(first_order_date) AS latest_acquisition
    FROM shop_customers GROUP BY ALL
) USING (channel_id)
