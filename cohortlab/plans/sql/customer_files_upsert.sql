-- The customer table after the latest accepted record of each id has replaced its rows.
WITH lines AS (
    SELECT *, coalesce(line_no = 1 AND line_text =
        'customer_id,first_order_date,acquisition_channel_id,acquisition_month_id,'
        || 'acquisition_channel_code,paid_social_subtype,acquisition_utm_campaign', false) AS is_header
    FROM landed_lines WHERE source_table = 'customers'
),
split AS (
    SELECT *, bool_or(is_header) OVER (PARTITION BY file_name) AS has_header,
           coalesce(regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}'), false) AS has_shape,
           [nullif(if(starts_with(part, '"'), replace(part[2:-2], '""', '"'), part), '')
            FOR part IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)] AS f
    FROM lines
),
typed AS (
    SELECT *, try_cast(regexp_extract(f[1], '^[0-9]{1,18}$') AS BIGINT) AS customer_id,
           try_cast(regexp_extract(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS began,
           try_cast(regexp_extract(f[3], '^[0-9]{1,18}$') AS BIGINT) AS channel_id,
           try_cast(regexp_extract(f[4], '^[0-9]{1,18}$') AS BIGINT) AS month_id
    FROM split WHERE has_header AND has_shape
),
accepted AS (
    SELECT * FROM typed
    WHERE customer_id IS NOT NULL
      AND list_count(f[1:4]) = list_count([customer_id, nullif(year(began), 0), channel_id, month_id])
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, line_id DESC) = 1
)
SELECT *, 'kept' AS change_kind FROM shop_customers ANTI JOIN accepted USING (customer_id)
UNION ALL
SELECT customer_id, began, channel_id, month_id, f[5], f[6], f[7],
       if(customer_id IN (SELECT customer_id FROM shop_customers), 'replaced', 'inserted')
FROM accepted
