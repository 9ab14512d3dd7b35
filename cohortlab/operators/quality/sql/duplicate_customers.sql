-- Customer ids with several rows.
SELECT customer_id, count(*) AS row_count, count(DISTINCT person) AS distinct_rows,
       ((count(*) - 1) * coalesce(any_value(spent), 0))::DOUBLE AS surplus_revenue
FROM shop_customers person
LEFT JOIN (
    SELECT customer_id, sum(gross_revenue) AS spent FROM shop_orders WHERE is_size_exchange = 0 GROUP BY ALL
) USING (customer_id)
GROUP BY customer_id HAVING row_count > 1
