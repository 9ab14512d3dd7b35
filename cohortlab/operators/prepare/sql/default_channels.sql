-- The built-in channels matched to the stored ones by code.
SELECT built_in.*, stored.channel_id AS stored_channel_id, stored.channel_name AS stored_channel_name
FROM (
    VALUES (1::BIGINT, 'Direct Mail', 'direct_mail'), (2, 'Paid Social', 'paid_social'), (3, 'Email', 'email'),
           (4, 'Organic', 'organic'), (5, 'Direct', 'direct')
) built_in (channel_id, channel_name, channel_code)
LEFT JOIN marketing_channels stored USING (channel_code)
