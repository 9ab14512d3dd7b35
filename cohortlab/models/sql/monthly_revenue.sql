-- The revenue of each calendar month that has sales, with or without a known buyer.
SELECT month_start, coalesce(sum(gross_revenue), 0)::DOUBLE AS revenue
FROM (SELECT DISTINCT * FROM shop_orders WHERE is_size_exchange = 0)
JOIN calendar_months ON order_date BETWEEN month_start AND month_end GROUP BY ALL
