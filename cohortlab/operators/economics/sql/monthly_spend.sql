-- All spend rows.
SELECT month_label, channel_name, spend::DOUBLE AS spend FROM channel_monthly_spend
