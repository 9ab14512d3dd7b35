-- The lowest id that each contact reaches through shared keys.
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
)
SELECT customer_id, min(reached) AS household_id, count(*) AS household_size,
       min(reached) = customer_id AS is_primary
FROM reach GROUP BY customer_id
