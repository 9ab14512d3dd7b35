-- The winning update of each order, and its number of versions.
WITH winners AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT order_id, update_id AS last_update_id, changed_at, is_cancelled, customer_id, order_date, gross_revenue,
       cogs, is_size_exchange, order_channel_id, versions
FROM winners
JOIN (SELECT order_id, count(DISTINCT update_id) AS versions FROM order_updates GROUP BY ALL) USING (order_id)
