-- Cost of goods as a fixed share of revenue.
SELECT DISTINCT order_id,
       round(gross_revenue::DECIMAL(30, 2) * CASE is_size_exchange WHEN 0 THEN 0.465 WHEN 1 THEN 0.65 END, 2)
           ::DECIMAL(18, 2) AS estimated_cogs,
       coalesce(cogs, estimated_cogs) AS filled_cogs, cogs IS NULL AND estimated_cogs IS NOT NULL AS is_estimated
FROM shop_orders
