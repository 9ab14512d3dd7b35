-- Members of each drop who share a household with a recipient.
WITH RECURSIVE keys AS (
    SELECT DISTINCT customer_id, kind,
           translate(trim(raw, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS match_key
    FROM prospect_contacts UNPIVOT (raw FOR kind IN (email_key, address_key))
    WHERE trim(raw, ' ') <> ''
),
spokes AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY kind, match_key) AS hub FROM keys),
links AS (SELECT customer_id AS one, hub AS other FROM spokes UNION SELECT hub, customer_id FROM spokes),
reach AS (
    SELECT DISTINCT customer_id, customer_id AS reached FROM prospect_contacts
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
),
housed AS (
    SELECT *, coalesce(known_home, customer_id) AS home,
           max(is_mailed) OVER (PARTITION BY drop_id, drop_date, audience_type, home) = 1 AS is_reached
    FROM (SELECT DISTINCT * FROM mail_assignments WHERE is_mailed IN (0, 1))
    LEFT JOIN (SELECT customer_id, min(reached) AS known_home FROM reach GROUP BY ALL) USING (customer_id)
)
SELECT drop_id, drop_date, audience_type, count(DISTINCT home) AS households,
       count(*) FILTER (is_mailed = 1) AS mailed,
       mailed - count(DISTINCT home) FILTER (is_reached) AS surplus_catalogs,
       count(*) FILTER (is_mailed = 0) AS holdout,
       count(*) FILTER (is_mailed = 0 AND is_reached) AS exposed_holdout,
       count(*) FILTER (known_home IS NULL) AS unmatched,
       exposed_holdout / nullif(holdout, 0) AS exposed_share
FROM housed GROUP BY drop_id, drop_date, audience_type
