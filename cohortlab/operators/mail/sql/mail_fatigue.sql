-- Conversion of both arms by catalogs received in the year before.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
members AS (SELECT DISTINCT * FROM mail_assignments WHERE is_mailed IN (0, 1)),
outcomes AS (
    SELECT drop_id, drop_date, audience_type, m.customer_id, is_mailed, (count(order_id) > 0)::INT AS converted,
           coalesce(sum(amount), 0) AS spent, coalesce(sum(profit), 0) AS earned
    FROM members m
    LEFT JOIN purchases p ON p.customer_id = m.customer_id AND order_date - drop_date BETWEEN 0 AND 45
    GROUP BY ALL
),
counted AS (
    SELECT *, (SELECT count(*) FROM members m
               WHERE m.customer_id = o.customer_id AND m.is_mailed = 1
                 AND o.drop_date - m.drop_date BETWEEN 1 AND 365) AS prior_catalogs
    FROM outcomes o
)
SELECT audience_type, prior_catalogs,
       count(*) FILTER (is_mailed = 1) AS mailed, count(*) FILTER (is_mailed = 0) AS holdout,
       sum(converted * is_mailed)::BIGINT AS mailed_converters,
       sum(converted * (1 - is_mailed))::BIGINT AS holdout_converters,
       avg(converted) FILTER (is_mailed = 1) - avg(converted) FILTER (is_mailed = 0) AS cvr_lift
FROM counted GROUP BY audience_type, prior_catalogs
