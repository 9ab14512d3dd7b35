-- The latest catalog within 45 days before each purchase.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT order_id, customer_id, gross_revenue, drop_id, (order_date - drop_date)::INT AS days_after_drop,
       count(*) OVER (PARTITION BY order_id) AS candidate_drops
FROM purchases
JOIN (SELECT DISTINCT customer_id, drop_id, drop_date FROM mail_assignments WHERE is_mailed = 1) USING (customer_id)
WHERE order_date - drop_date BETWEEN 0 AND 45
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY drop_date DESC, drop_id) = 1
