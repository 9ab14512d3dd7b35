-- The five earliest customer rows under each channel name.
SELECT channel_name AS acquisition_channel, customer_id, first_order_date, acquisition_utm_campaign,
       paid_social_subtype
FROM shop_customers JOIN marketing_channels ON channel_id = acquisition_channel_id
QUALIFY 5 >= row_number() OVER (
    PARTITION BY acquisition_channel
    ORDER BY first_order_date NULLS LAST, customer_id, acquisition_utm_campaign NULLS LAST,
             paid_social_subtype NULLS LAST
)
