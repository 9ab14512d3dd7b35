-- Sales within 45 days of each assignment.
WITH answers AS (
    SELECT drop_id, drop_date, audience_type, a.customer_id, is_mailed,
           (count(order_id) > 0)::INT AS converted, coalesce(sum(gross_revenue), 0) AS spent
    FROM mail_assignments a
    LEFT JOIN shop_orders sale
      ON sale.customer_id = a.customer_id AND is_size_exchange = 0 AND order_date - drop_date BETWEEN 0 AND 45
    GROUP BY ALL
)
SELECT * EXCLUDE (converted, spent), converted AS converted_45d, spent::DOUBLE AS revenue_45d FROM answers
