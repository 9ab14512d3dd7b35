-- Sound and malformed lines per landed file.
WITH lines AS (
    SELECT *, coalesce(regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}'), false) AS is_sound,
           CASE source_table
               WHEN 'orders' THEN 'order_id,customer_id,order_date,gross_revenue,cogs,is_size_exchange,order_channel_id'
               WHEN 'customers' THEN 'customer_id,first_order_date,acquisition_channel_id,acquisition_month_id,'
                                     || 'acquisition_channel_code,paid_social_subtype,acquisition_utm_campaign'
           END AS expected_header
    FROM landed_lines
)
SELECT file_name, source_table, count(*) FILTER (line_no = 1 AND line_text = expected_header) > 0 AS header_ok,
       count(*) FILTER (line_no > 1) AS data_lines, count(*) FILTER (line_no > 1 AND is_sound) AS sound_lines,
       data_lines - sound_lines AS malformed_lines,
       min(line_no) FILTER (line_no > 1 AND NOT is_sound) AS first_malformed_line
FROM lines GROUP BY file_name, source_table
