-- Each year's incremental margin over its direct-mail spend.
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
drops AS (
    SELECT drop_id, drop_date, audience_type, sum(is_mailed) AS sent, sum(earned * is_mailed) AS brought,
           avg(earned) FILTER (is_mailed = 1) - avg(earned) FILTER (is_mailed = 0) AS lift
    FROM outcomes GROUP BY ALL HAVING count(DISTINCT is_mailed) = 2
),
years AS (
    SELECT year(drop_date)::INT AS drop_year, count(*) AS tests, sum(sent)::BIGINT AS mailed,
           sum(brought)::DOUBLE AS mailed_margin, sum(lift * sent) AS incremental_margin
    FROM drops GROUP BY ALL
),
costs AS (
    SELECT calendar_year AS drop_year, sum(spend) AS cost
    FROM channel_monthly_spend JOIN calendar_months USING (month_id) JOIN marketing_channels c USING (channel_id)
    WHERE c.channel_code = 'direct_mail' GROUP BY ALL
)
SELECT years.*, coalesce(cost, 0)::DOUBLE AS spend, mailed_margin / nullif(cost, 0) AS apparent_return,
       incremental_margin / nullif(cost, 0) AS incremental_return
FROM years LEFT JOIN costs USING (drop_year)
