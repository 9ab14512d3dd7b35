-- The mailed arm of each drop less its holdout.
WITH answers AS (
    SELECT drop_id, drop_date, audience_type, a.customer_id, is_mailed,
           (count(order_id) > 0)::INT AS converted, coalesce(sum(gross_revenue), 0) AS spent
    FROM mail_assignments a
    LEFT JOIN shop_orders sale
      ON sale.customer_id = a.customer_id AND is_size_exchange = 0 AND order_date - drop_date BETWEEN 0 AND 45
    GROUP BY ALL
),
arms AS (
    SELECT drop_id, drop_date, audience_type, is_mailed,
           round((100 * sum(converted) / count(*))::DECIMAL(30, 9), 2) AS rate,
           round((sum(spent) / count(*))::DECIMAL(30, 9), 2) AS mean
    FROM answers GROUP BY ALL
)
SELECT drop_id, drop_date, audience_type,
       mailed.rate::DOUBLE AS mailed_cvr_pct, holdout.rate::DOUBLE AS holdout_cvr_pct,
       (mailed.rate - holdout.rate)::DOUBLE AS incremental_cvr_pp,
       mailed.mean::DOUBLE AS mailed_avg_rev, holdout.mean::DOUBLE AS holdout_avg_rev,
       (mailed.mean - holdout.mean)::DOUBLE AS incremental_avg_rev
FROM (SELECT DISTINCT drop_id, drop_date, audience_type FROM arms)
LEFT JOIN (SELECT * FROM arms WHERE is_mailed = 1) mailed USING (drop_id, drop_date, audience_type)
LEFT JOIN (SELECT * FROM arms WHERE is_mailed = 0) holdout USING (drop_id, drop_date, audience_type)
