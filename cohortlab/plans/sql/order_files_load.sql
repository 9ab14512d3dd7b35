-- The status and values of every landed order line.
WITH lines AS (
    SELECT *, coalesce(line_no = 1 AND line_text =
        'order_id,customer_id,order_date,gross_revenue,cogs,is_size_exchange,order_channel_id', false) AS is_header
    FROM landed_lines WHERE source_table = 'orders'
),
split AS (
    SELECT *, bool_or(is_header) OVER (PARTITION BY file_name) AS has_header,
           coalesce(regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}'), false) AS has_shape,
           [nullif(if(starts_with(part, '"'), replace(part[2:-2], '""', '"'), part), '')
            FOR part IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)] AS f
    FROM lines
),
typed AS (
    SELECT *, try_cast(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) AS v1,
           try_cast(regexp_extract(f[2], '^-?[0-9]+$') AS BIGINT) AS v2,
           try_cast(regexp_extract(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS v3,
           try_cast(regexp_extract(f[4], '^-?[0-9]+(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) AS v4,
           try_cast(regexp_extract(f[5], '^-?[0-9]+(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) AS v5,
           try_cast(regexp_extract(f[6], '^-?[0-9]+$') AS INTEGER) AS v6,
           try_cast(regexp_extract(f[7], '^-?[0-9]+$') AS BIGINT) AS v7
    FROM split WHERE NOT is_header
),
assessed AS (
    SELECT *, CASE WHEN NOT has_header THEN 'bad_header' WHEN NOT has_shape THEN 'bad_shape'
                   WHEN v1 IS NULL OR year(v3) = 0
                     OR list_count(f) <> list_count([v1, v2, year(v3), v4, v5, v6, v7]) THEN 'bad_value'
                   ELSE 'ok' END AS status
    FROM typed
)
SELECT line_id, line.file_name, line.line_no, line.status, ok.v1 AS order_id, ok.v2 AS customer_id,
       ok.v3 AS order_date, ok.v4 AS gross_revenue, ok.v5 AS cogs, ok.v6 AS is_size_exchange,
       ok.v7 AS order_channel_id
FROM assessed line LEFT JOIN (SELECT * FROM assessed WHERE status = 'ok') ok USING (line_id)
