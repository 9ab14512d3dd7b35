-- Customer rows against their first order and their channel.
WITH firsts AS (
    SELECT * FROM shop_orders WHERE order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1
),
findings AS (
    SELECT customer_id, unnest([
        if(order_id IS NULL, 'no_dated_order', NULL),
        if(order_id IS NOT NULL AND order_date IS DISTINCT FROM first_order_date, 'first_date_mismatch', NULL),
        if(order_id IS NOT NULL AND order_channel_id IS DISTINCT FROM acquisition_channel_id,
           'first_channel_mismatch', NULL),
        if(channel_id IS NOT NULL AND channel_code IS DISTINCT FROM acquisition_channel_code,
           'stale_channel_code', NULL),
        if((channel_code = 'paid_social') = (coalesce(paid_social_subtype, '') = ''), 'subtype_mismatch', NULL)
    ]) AS finding
    FROM shop_customers LEFT JOIN firsts USING (customer_id)
    LEFT JOIN marketing_channels ON channel_id = acquisition_channel_id
)
SELECT *, count(*) AS row_count FROM findings WHERE finding IS NOT NULL GROUP BY ALL
