-- The people who undermine each drop, counted.
WITH checked AS (
    SELECT *,
           drop_date - (SELECT min(first_order_date) FROM shop_customers c
                        WHERE c.customer_id = this.customer_id) AS tenure,
           EXISTS (SELECT 1 FROM mail_assignments other
                   WHERE other.customer_id = this.customer_id AND other.drop_id <> this.drop_id
                     AND other.is_mailed = 1 AND abs(other.drop_date - this.drop_date) <= 45) AS got_another
    FROM mail_assignments this
)
SELECT drop_id, drop_date, audience_type, count(DISTINCT customer_id) AS people,
       count(DISTINCT customer_id) FILTER (is_mailed = 1) AS mailed,
       count(DISTINCT customer_id) FILTER (is_mailed = 0) AS holdout,
       mailed + holdout - count(DISTINCT customer_id) FILTER (is_mailed IN (0, 1)) AS both_arms,
       people - (mailed + holdout - both_arms) AS no_arm,
       (mailed - 4 * holdout) / nullif(2 * sqrt(mailed + holdout), 0) AS split_z,
       count(DISTINCT customer_id) FILTER (
           (audience_type = 'buyer_file' AND coalesce(tenure, 0) <= 90)
           OR (audience_type = 'prospect' AND tenure > 0)
       ) AS ineligible,
       count(DISTINCT customer_id) FILTER (is_mailed = 0 AND got_another) AS contaminated_holdout
FROM checked GROUP BY drop_id, drop_date, audience_type
