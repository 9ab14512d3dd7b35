-- Month-to-date platform spend against the prorated seasonal budget.
WITH days AS (
    SELECT spend_date, coalesce(sum(spend), 0) AS spent,
           CASE WHEN month(spend_date) >= 10 THEN 1.25 WHEN month(spend_date) <= 2 THEN 0.85 ELSE 1 END
               * (SELECT monthly_budget FROM channel_budgets WHERE channel_code = 'paid_social') AS budget
    FROM social_spend GROUP BY spend_date
)
SELECT spend_date, spent::DOUBLE AS day_spend, (sum(spent) OVER this_month)::DOUBLE AS month_to_date_spend,
       round((budget * day(spend_date) / day(last_day(spend_date)))::DECIMAL(30, 9), 2)::DOUBLE
           AS planned_to_date,
       month_to_date_spend / nullif(planned_to_date, 0) AS pace
FROM days WINDOW this_month AS (PARTITION BY date_trunc('month', spend_date) ORDER BY spend_date)
