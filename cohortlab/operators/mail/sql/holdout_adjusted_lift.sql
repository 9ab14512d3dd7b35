-- Revenue lift adjusted for the 180 days before the drop.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
members AS (SELECT DISTINCT * FROM mail_assignments WHERE is_mailed IN (0, 1)),
spending AS (
    SELECT drop_id, drop_date, audience_type, customer_id, is_mailed,
           sum(if(drop_date - order_date BETWEEN 1 AND 180, amount, 0)) AS x,
           sum(if(order_date - drop_date BETWEEN 0 AND 45, amount, 0)) AS y
    FROM members LEFT JOIN purchases USING (customer_id)
    GROUP BY drop_id, drop_date, audience_type, customer_id, is_mailed
)
SELECT drop_id, drop_date, audience_type, count(*) AS members,
       avg(y) FILTER (is_mailed = 1) - avg(y) FILTER (is_mailed = 0) AS raw_lift,
       avg(x) FILTER (is_mailed = 1) - avg(x) FILTER (is_mailed = 0) AS prior_gap,
       if(min(x) < max(x), regr_slope(y, x), 0) AS theta, raw_lift - theta * prior_gap AS adjusted_lift,
       if(min(x) < max(x) AND min(y) < max(y), pow(corr(x, y), 2), 0) AS variance_reduction
FROM spending GROUP BY drop_id, drop_date, audience_type HAVING count(DISTINCT is_mailed) = 2
