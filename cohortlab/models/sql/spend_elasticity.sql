-- Least squares of log customers on log spend, per channel.
WITH cells AS (
    SELECT channel_id, cost, won
    FROM (SELECT month_id, channel_id, sum(spend) AS cost FROM channel_monthly_spend GROUP BY ALL)
    JOIN (
        SELECT acquisition_month_id AS month_id, acquisition_channel_id AS channel_id,
               count(DISTINCT customer_id) AS won
        FROM shop_customers GROUP BY ALL
    ) USING (month_id, channel_id)
    SEMI JOIN calendar_months USING (month_id) SEMI JOIN marketing_channels USING (channel_id)
    WHERE cost > 0
)
SELECT channel_id, count(*) AS months_used, regr_intercept(ln(won), ln(cost)) AS intercept,
       if(min(won) < max(won), regr_slope(ln(won), ln(cost)), 0) AS elasticity,
       if(min(won) < max(won), regr_r2(ln(won), ln(cost)), NULL) AS r_squared,
       sum(cost) / sum(won) AS average_cac, if(elasticity > 0, average_cac / elasticity, NULL) AS marginal_cac
FROM cells GROUP BY channel_id HAVING count(*) >= 3 AND min(cost) < max(cost)
