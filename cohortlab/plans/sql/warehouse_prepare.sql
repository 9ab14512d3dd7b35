-- Customer records derived from first orders.
WITH firsts AS (
    SELECT * FROM shop_orders WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1
),
subtypes AS (
    SELECT customer_id, min(paid_social_subtype) AS subtype
    FROM shop_customers WHERE paid_social_subtype IN ('acquisition', 'buyer_file') GROUP BY ALL
)
SELECT customer_id, order_date AS first_order_date, order_channel_id AS acquisition_channel_id,
       1 + date_diff('month', (SELECT date_trunc('month', min(order_date)) FROM shop_orders),
                     date_trunc('month', order_date)) AS acquisition_month_id,
       channel_code AS acquisition_channel_code,
       if(channel_code = 'paid_social', subtype, NULL) AS paid_social_subtype,
       if(channel_code = 'paid_social', 'meta_' || subtype, channel_code) || strftime(order_date, '_%Y_%m')
           AS acquisition_utm_campaign
FROM firsts LEFT JOIN subtypes USING (customer_id) LEFT JOIN marketing_channels ON channel_id = order_channel_id
