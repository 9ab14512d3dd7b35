-- Each buyer's standing in each month, counted.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
ages AS (
    SELECT DISTINCT month_start, customer_id, date_diff('month', date_trunc('month', order_date), month_start) AS age
    FROM calendar_months, purchases
),
standings AS (
    SELECT month_start, customer_id, bool_or(age BETWEEN 1 AND 12) AS was_active,
           bool_or(age BETWEEN 0 AND 11) AS is_active, max(age) = 0 AS is_new
    FROM ages GROUP BY ALL
)
SELECT month_start, count(*) FILTER (was_active) AS opening_buyers, count(*) FILTER (is_new) AS new_buyers,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS reactivated_buyers,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_buyers, count(*) FILTER (is_active) AS closing_buyers
FROM calendar_months LEFT JOIN standings USING (month_start) GROUP BY month_start
