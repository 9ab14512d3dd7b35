-- Contacts who had not bought before each prospect drop.
SELECT drop_id, drop_date, customer_id FROM mail_drops, prospect_contacts WHERE audience_type = 'prospect'
EXCEPT
SELECT drop_id, drop_date, customer_id FROM mail_drops JOIN shop_customers ON first_order_date < drop_date
