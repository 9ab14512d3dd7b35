-- Orders that match no customer row.
SELECT order_id, customer_id, order_date, gross_revenue, count(*) AS row_count,
       CASE WHEN customer_id IS NULL THEN 'anonymous' WHEN customer_id >= 9000000000 THEN 'prospect'
            ELSE 'orphan' END AS orphan_kind
FROM shop_orders ANTI JOIN shop_customers USING (customer_id) GROUP BY ALL
