-- Daily order counts against the median and median deviation of the 28 days before.
WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM shop_orders
),
series AS (
    SELECT channel_id, day, count(DISTINCT order_id) AS n
    FROM (SELECT * FROM marketing_channels, days)
    LEFT JOIN shop_orders ON order_date = day AND order_channel_id = channel_id GROUP BY ALL
    UNION ALL
    SELECT NULL, day, count(DISTINCT order_id) FROM days LEFT JOIN shop_orders ON order_date = day GROUP BY day
),
compared AS (
    SELECT *, median(n::DOUBLE) OVER recent AS baseline, mad(n::DOUBLE) OVER recent AS spread
    FROM series
    WINDOW recent AS (PARTITION BY channel_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 28
)
SELECT channel_id, day AS order_date, n AS orders, baseline, spread,
       (n - baseline) / greatest(spread, 1) AS anomaly_score,
       CASE WHEN anomaly_score > 4 THEN 'spike' WHEN anomaly_score < -4 THEN 'drop' ELSE 'ok' END AS anomaly_flag
FROM compared
