-- Seasonal budgets and booked spend for every month and channel.
WITH cells AS (
    SELECT month_id, month_label, channel_id, channel_code,
           CASE WHEN month_number IN (10, 11, 12) THEN 1.25 WHEN month_number IN (1, 2) THEN 0.85 ELSE 1 END AS factor,
           (SELECT monthly_budget FROM channel_budgets b WHERE b.channel_code = c.channel_code) AS budget,
           (SELECT coalesce(sum(spend), 0) FROM channel_monthly_spend s
            WHERE s.month_id = m.month_id AND s.channel_id = c.channel_id) AS actual
    FROM calendar_months m, marketing_channels c
)
SELECT month_id, month_label, channel_id, channel_code, factor::DOUBLE AS season_factor,
       round(factor * budget, 2)::DOUBLE AS planned_spend, actual::DOUBLE AS actual_spend,
       (actual - round(factor * budget, 2))::DOUBLE AS overspend
FROM cells
