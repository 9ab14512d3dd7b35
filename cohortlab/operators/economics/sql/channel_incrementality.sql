-- New customers beyond the holdouts' rate, pooled over each channel's tests.
WITH members AS (
    SELECT channel_id, 'test ' || test_id AS test, start_date, end_date, customer_id, is_exposed
    FROM channel_test_assignments JOIN channel_tests USING (test_id)
    UNION
    SELECT channel_id, 'drop ' || drop_id, drop_date, drop_date + 45, customer_id, is_mailed
    FROM mail_assignments JOIN marketing_channels ON channel_code = 'direct_mail'
    WHERE audience_type = 'prospect'
),
firsts AS (SELECT customer_id, min(order_date) AS won_on FROM shop_orders WHERE is_size_exchange = 0 GROUP BY ALL),
arms AS (
    SELECT channel_id, count(*) FILTER (is_exposed = 1) AS n1, count(*) FILTER (is_exposed = 0) AS n0,
           count(*) FILTER (is_exposed = 1 AND won_on BETWEEN start_date AND end_date) AS won, won / n1 AS p1,
           count(*) FILTER (is_exposed = 0 AND won_on BETWEEN start_date AND end_date) / n0 AS p0
    FROM members LEFT JOIN firsts USING (customer_id) GROUP BY channel_id, test, start_date
)
SELECT channel_id, count(*) AS tests, sum(n1)::BIGINT AS exposed, sum(n0)::BIGINT AS holdout,
       sum(won)::BIGINT AS exposed_won, sum(n1 * (p1 - p0)) AS incremental_customers,
       sqrt(sum(n1 * n1 * (p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0))) AS standard_error,
       incremental_customers / nullif(exposed_won, 0) AS caused_share
FROM arms WHERE n1 > 0 AND n0 > 0 GROUP BY channel_id
