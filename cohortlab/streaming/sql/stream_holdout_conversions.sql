-- Members paired with their purchases of the next 45 days.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
members AS (SELECT DISTINCT * FROM mail_assignments WHERE is_mailed IN (0, 1))
SELECT members.*, order_id, gross_revenue, (order_date - drop_date)::INT AS days_after_drop
FROM members JOIN purchases USING (customer_id) WHERE order_date - drop_date BETWEEN 0 AND 45
