-- The people mailed in each drop.
SELECT drop_id, list(DISTINCT customer_id) AS people FROM mail_assignments WHERE is_mailed = 1 GROUP BY drop_id
