-- Stored campaign tags that differ from the standard ones.
SELECT customer_id, acquisition_utm_campaign AS stored_tag,
       if(acquisition_channel_code = 'paid_social', 'meta_' || nullif(paid_social_subtype, ''),
          nullif(acquisition_channel_code, '')) || strftime(first_order_date, '_%Y_%m') AS standard_tag
FROM shop_customers WHERE stored_tag IS DISTINCT FROM standard_tag
