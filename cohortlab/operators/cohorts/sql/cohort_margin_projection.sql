-- Observed margin per customer, plus the channel's rates at the ages still to come.
WITH members AS (
    SELECT DISTINCT ON (customer_id) customer_id, date_trunc('month', first_order_date)::DATE AS cohort_month,
           acquisition_channel_id AS channel_id
    FROM shop_customers WHERE first_order_date IS NOT NULL AND acquisition_channel_id IS NOT NULL
    ORDER BY customer_id, first_order_date, acquisition_channel_id
),
cohorts AS (
    SELECT cohort_month, channel_id, count(*) AS customers, datediff('month', cohort_month, DATE '2026-12-01') AS reached
    FROM members WHERE year(cohort_month) <= 2026 GROUP BY ALL
),
earned AS (
    SELECT cohort_month, channel_id, datediff('month', cohort_month, order_date) AS age, sum(gross_revenue - cogs) AS margin
    FROM (SELECT DISTINCT * FROM shop_orders WHERE is_size_exchange = 0) JOIN members USING (customer_id) GROUP BY ALL
),
triangle AS (
    SELECT * REPLACE (coalesce(margin, 0)::DOUBLE AS margin)
    FROM (SELECT *, unnest(range(reached + 1)) AS age FROM cohorts) LEFT JOIN earned USING (cohort_month, channel_id, age)
),
rates AS (SELECT channel_id, age, sum(margin) / sum(customers) AS rate FROM triangle GROUP BY ALL),
pooled AS (SELECT age, median(rate) AS rate FROM rates GROUP BY age)
SELECT cohort_month, channel_id, customers,
       (SELECT sum(margin) FROM triangle t WHERE t.cohort_month = c.cohort_month AND t.channel_id = c.channel_id)
           / customers AS observed_margin,
       (SELECT sum(coalesce(t.margin / t.customers, r.rate, p.rate))
        FROM pooled p
        LEFT JOIN (SELECT * FROM rates WHERE channel_id = c.channel_id) r USING (age)
        LEFT JOIN (SELECT * FROM triangle WHERE channel_id = c.channel_id AND cohort_month = c.cohort_month) t USING (age)
       ) AS projected_margin
FROM cohorts c
