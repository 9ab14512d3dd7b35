-- Every month from the first order to the last.
WITH starts AS (
    SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM shop_orders
)
SELECT row_number() OVER (ORDER BY month_start) AS month_id, month_start, last_day(month_start) AS month_end,
       year(month_start)::INT AS calendar_year, month(month_start)::INT AS month_number,
       strftime(month_start, '%Y-%m') AS month_label
FROM starts
