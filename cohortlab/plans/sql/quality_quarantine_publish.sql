-- The verdict on every customer and order row, counted.
WITH numbered_customers AS (
    SELECT *, row_number() OVER (PARTITION BY person) AS copy_no,
           count(DISTINCT person) OVER (PARTITION BY customer_id) AS variants
    FROM shop_customers person
),
numbered_orders AS (SELECT *, row_number() OVER (PARTITION BY order_id) AS copy_no FROM shop_orders),
assessed AS (
    SELECT 'shop_customers' AS table_name, customer_id AS id, NULL AS amount,
           CASE WHEN variants > 1 THEN 'conflict' WHEN copy_no > 1 THEN 'copy'
                WHEN channel_id IS NULL THEN 'bad_channel' WHEN month_id IS NULL THEN 'bad_month'
                ELSE 'published' END AS verdict
    FROM numbered_customers
    LEFT JOIN marketing_channels ON channel_id = acquisition_channel_id
    LEFT JOIN calendar_months ON month_id = acquisition_month_id
    UNION ALL
    SELECT 'shop_orders', order_id, coalesce(gross_revenue, 0),
           CASE WHEN copy_no > 1 THEN 'copy'
                WHEN customer_id < 9000000000 AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
                    THEN 'orphan'
                WHEN channel_id IS NULL THEN 'bad_channel' ELSE 'published' END
    FROM numbered_orders LEFT JOIN marketing_channels ON channel_id = order_channel_id
)
SELECT table_name, verdict, count(*) AS row_count, count(DISTINCT id) AS distinct_ids, sum(amount)::DOUBLE AS revenue
FROM assessed GROUP BY ALL
