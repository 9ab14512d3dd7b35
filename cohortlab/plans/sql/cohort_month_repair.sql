-- Customer rows whose stored month is not that of their first order date.
SELECT customer_id, first_order_date, acquisition_month_id AS stored_month_id, month_id AS assigned_month_id
FROM shop_customers LEFT JOIN calendar_months ON month_start = date_trunc('month', first_order_date)
WHERE acquisition_month_id IS DISTINCT FROM month_id
