-- Each order's versions in the order of their changes.
WITH versions AS (
    SELECT DISTINCT *,
           if(is_cancelled <> 1 AND is_size_exchange = 0, coalesce(gross_revenue, 0), 0)::DECIMAL(18, 2) AS net_revenue
    FROM order_updates
)
SELECT update_id, order_id, (row_number() OVER history)::INT AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER history AS valid_to, valid_to IS NULL AS is_current, is_cancelled, net_revenue,
       (net_revenue - lag(net_revenue, 1, 0) OVER history)::DECIMAL(18, 2) AS revenue_change
FROM versions WINDOW history AS (PARTITION BY order_id ORDER BY changed_at, update_id)
