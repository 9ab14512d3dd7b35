-- The customers as CSV carries them: empty text becomes null.
SELECT * REPLACE (
    nullif(acquisition_channel_code, '') AS acquisition_channel_code,
    nullif(paid_social_subtype, '') AS paid_social_subtype,
    nullif(acquisition_utm_campaign, '') AS acquisition_utm_campaign
)
FROM shop_customers
