-- Platform spend per campaign type.
SELECT campaign_type AS meta_bucket, sum(spend)::DOUBLE AS spend FROM social_spend GROUP BY ALL
