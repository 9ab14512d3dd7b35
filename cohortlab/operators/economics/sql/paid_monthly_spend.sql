-- The spend rows with a positive amount.
SELECT month_label, channel_name, spend::DOUBLE AS spend FROM channel_monthly_spend WHERE spend > 0
