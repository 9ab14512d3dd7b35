-- Platform rows for every day and campaign type.
WITH days AS (
    SELECT unnest(generate_series(min(spend_date), max(spend_date), INTERVAL 1 DAY))::DATE AS spend_date
    FROM social_spend
),
types AS (SELECT DISTINCT campaign_type FROM social_spend WHERE campaign_type IS NOT NULL)
SELECT spend_date, campaign_type, count(s.spend_date) AS source_rows, coalesce(sum(s.spend), 0)::DOUBLE AS spend,
       coalesce(sum(s.platform_reported_purchases), 0)::BIGINT AS platform_reported_purchases
FROM (SELECT * FROM days, types) LEFT JOIN social_spend s USING (spend_date, campaign_type)
GROUP BY ALL
