-- Responses per drop and arm.
WITH answers AS (
    SELECT drop_id, drop_date, audience_type, a.customer_id, is_mailed,
           (count(order_id) > 0)::INT AS converted, coalesce(sum(gross_revenue), 0) AS spent
    FROM mail_assignments a
    LEFT JOIN shop_orders sale
      ON sale.customer_id = a.customer_id AND is_size_exchange = 0 AND order_date - drop_date BETWEEN 0 AND 45
    GROUP BY ALL
)
SELECT drop_id, drop_date, audience_type, is_mailed, count(*) AS customers, sum(converted)::BIGINT AS converters,
       round((100 * sum(converted) / count(*))::DECIMAL(30, 9), 2)::DOUBLE AS cvr_pct,
       round((sum(spent) / count(*))::DECIMAL(30, 9), 2)::DOUBLE AS avg_revenue_45d,
       sum(spent)::DOUBLE AS total_revenue_45d
FROM answers GROUP BY ALL
