-- Revenue before and after the updates, and what explains the difference.
WITH winners AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT DISTINCT *, NULL::BIGINT AS last_update_id FROM shop_orders ANTI JOIN winners USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, order_date, gross_revenue, cogs, is_size_exchange, order_channel_id, update_id
    FROM winners WHERE is_cancelled <> 1
),
entries AS (
    SELECT DISTINCT *, -1 AS sign, order_id IN (SELECT order_id FROM merged) AS in_both FROM shop_orders
    UNION ALL
    SELECT * EXCLUDE (last_update_id), 1, order_id IN (SELECT order_id FROM shop_orders) FROM merged
)
SELECT date_trunc('month', order_date)::DATE AS order_month, order_channel_id,
       coalesce(sum(gross_revenue) FILTER (sign < 0), 0)::DOUBLE AS revenue_before,
       coalesce(sum(gross_revenue) FILTER (sign > 0 AND NOT in_both), 0)::DOUBLE AS added_revenue,
       coalesce(sum(gross_revenue) FILTER (sign < 0 AND NOT in_both), 0)::DOUBLE AS cancelled_revenue,
       coalesce(sum(sign * gross_revenue) FILTER (in_both), 0)::DOUBLE AS corrected_revenue,
       coalesce(sum(gross_revenue) FILTER (sign > 0), 0)::DOUBLE AS revenue_after
FROM entries WHERE is_size_exchange = 0 GROUP BY ALL
