-- Members who have responded by each day after a drop.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
members AS (SELECT DISTINCT * FROM mail_assignments WHERE is_mailed IN (0, 1)),
waits AS (
    SELECT *, (SELECT min(order_date) FROM purchases p
               WHERE p.customer_id = m.customer_id AND order_date >= m.drop_date) - drop_date AS waited
    FROM members m
)
SELECT drop_id, drop_date, audience_type, day::INT AS day_no,
       count(*) FILTER (is_mailed = 1 AND waited <= day) AS mailed_converters,
       count(*) FILTER (is_mailed = 0 AND waited <= day) AS holdout_converters,
       mailed_converters / nullif(count(*) FILTER (is_mailed = 1), 0) AS mailed_cvr,
       holdout_converters / nullif(count(*) FILTER (is_mailed = 0), 0) AS holdout_cvr,
       mailed_cvr - holdout_cvr AS cvr_lift
FROM waits, range(46) days (day) GROUP BY drop_id, drop_date, audience_type, day
