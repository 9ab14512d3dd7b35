-- Fifths by rank on recency, frequency and revenue.
WITH purchases AS (
    SELECT DISTINCT *, coalesce(gross_revenue, 0) AS amount, coalesce(gross_revenue - cogs, 0) AS profit
    FROM shop_orders
    WHERE is_size_exchange = 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
buyers AS (
    SELECT customer_id, (DATE '2026-12-31' - max(order_date))::INT AS recency_days, count(*) AS bought,
           sum(amount) AS spent, count(*) OVER () AS n
    FROM purchases WHERE order_date <= DATE '2026-12-31' GROUP BY customer_id
)
SELECT customer_id, recency_days, bought AS purchases, spent::DOUBLE AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY bought) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INT AS m_score,
       concat(r_score, f_score, m_score) AS rfm_cell
FROM buyers
