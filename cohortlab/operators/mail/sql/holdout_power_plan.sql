-- The minimum detectable lift of each drop at an 80/20 split.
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
evidence AS (
    SELECT d.drop_id, d.drop_date, d.audience_type, count(converted) AS past_holdout, avg(converted) AS baseline_cvr
    FROM mail_drops d
    LEFT JOIN outcomes o ON o.audience_type = d.audience_type AND is_mailed = 0 AND d.drop_date - o.drop_date > 45
    GROUP BY ALL
),
began AS (SELECT customer_id, min(first_order_date) AS since FROM shop_customers GROUP BY ALL),
pools AS (
    SELECT drop_id, customer_id FROM mail_drops, began WHERE audience_type = 'buyer_file' AND drop_date - since > 90
    UNION
    SELECT drop_id, customer_id FROM mail_drops, prospect_contacts LEFT JOIN began USING (customer_id)
    WHERE audience_type = 'prospect' AND coalesce(since >= drop_date, true)
)
SELECT *, (1.96 + 0.8416) * sqrt(
           baseline_cvr * (1 - baseline_cvr) * (1 / nullif(0.8 * pool_size, 0) + 1 / nullif(0.2 * pool_size, 0))
       ) AS detectable_lift
FROM (SELECT evidence.*, count(customer_id) AS pool_size FROM evidence LEFT JOIN pools USING (drop_id) GROUP BY ALL)
