-- Spend, customers and revenue per cleaned campaign tag.
WITH tagged AS (
    SELECT customer_id, first_order_date,
           translate(trim(acquisition_utm_campaign, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS campaign
    FROM shop_customers
),
won AS (
    SELECT campaign, count(DISTINCT customer_id) AS people, sum(gross_revenue) AS earned
    FROM (
        SELECT * FROM tagged WHERE campaign <> ''
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY first_order_date NULLS LAST, campaign) = 1
    )
    LEFT JOIN (SELECT DISTINCT * FROM shop_orders WHERE is_size_exchange = 0) USING (customer_id)
    GROUP BY ALL
),
spent AS (
    SELECT translate(trim(utm_campaign, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS campaign,
           sum(spend)::DOUBLE AS spend
    FROM social_spend WHERE trim(utm_campaign, ' ') <> '' GROUP BY ALL
)
SELECT campaign, spend, coalesce(people, 0) AS customers, coalesce(earned, 0)::DOUBLE AS revenue,
       spend / people AS cac, revenue / nullif(spend, 0) AS roas
FROM won FULL JOIN spent USING (campaign)
