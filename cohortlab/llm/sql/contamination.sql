WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), words AS (
    SELECT row_id, is_item, id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), phrases AS (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM words
), hits AS (
    SELECT doc.row_id, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + len(item.ahead))) AS place
    FROM phrases AS doc
    JOIN phrases AS item ON item.word = doc.word AND item.ahead = doc.ahead[1:len(item.ahead)]
    WHERE NOT doc.is_item AND item.is_item AND (item.place = 1 OR len(item.ahead) = 13)
), totals AS (
    SELECT row_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM hits GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals USING (row_id)
WHERE NOT is_item
