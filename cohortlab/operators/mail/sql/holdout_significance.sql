-- A two-proportion z test and Welch's t per drop.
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
tests AS (
    SELECT drop_id, drop_date, audience_type, avg(converted) AS p,
           count(*) FILTER (is_mailed = 1) AS n1, count(*) FILTER (is_mailed = 0) AS n0,
           avg(converted) FILTER (is_mailed = 1) AS p1, avg(converted) FILTER (is_mailed = 0) AS p0,
           avg(spent) FILTER (is_mailed = 1) AS m1, avg(spent) FILTER (is_mailed = 0) AS m0,
           var_samp(spent) FILTER (is_mailed = 1) AS v1, var_samp(spent) FILTER (is_mailed = 0) AS v0
    FROM outcomes GROUP BY ALL
)
SELECT drop_id, drop_date, audience_type, n1 AS mailed, n0 AS holdout, p1 - p0 AS cvr_lift,
       cvr_lift - 1.96 * sqrt(p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0) AS cvr_lift_low,
       cvr_lift + 1.96 * sqrt(p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0) AS cvr_lift_high,
       cvr_lift / nullif(sqrt(p * (1 - p) * (1 / nullif(n1, 0) + 1 / nullif(n0, 0))), 0) AS cvr_z,
       m1 - m0 AS revenue_lift, revenue_lift / nullif(sqrt(v1 / n1 + v0 / n0), 0) AS revenue_t
FROM tests
