-- Totals over all pairs of a customer row and an order row.
SELECT customer_id, sum(if(is_sale, gross_revenue, 0))::DOUBLE AS ltv_revenue,
       count(if(is_sale, 1, NULL)) AS order_count,
       count(if(is_sale AND order_date > first_order_date, 1, NULL)) AS rebuy_orders
FROM shop_customers JOIN (SELECT *, is_size_exchange = 0 AS is_sale FROM shop_orders) USING (customer_id)
GROUP BY customer_id
