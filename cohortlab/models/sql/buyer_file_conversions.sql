-- Whether each member of the buyer-file drops from 2026 on converted.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
members AS (SELECT DISTINCT * FROM mail_assignments WHERE is_mailed IN (0, 1)),
outcomes AS (
    SELECT drop_id, drop_date, audience_type, m.customer_id, is_mailed, (count(order_id) > 0)::INT AS converted,
           coalesce(sum(amount), 0) AS spent, coalesce(sum(profit), 0) AS earned
    FROM members m
    LEFT JOIN purchases p ON p.customer_id = m.customer_id AND order_date - drop_date BETWEEN 0 AND 45
    GROUP BY ALL
)
SELECT drop_id, drop_date, customer_id, is_mailed, converted
FROM outcomes WHERE audience_type = 'buyer_file' AND year(drop_date) >= 2026
