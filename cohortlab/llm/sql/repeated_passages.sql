WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
), windows AS (
    SELECT *, count(*) OVER ahead AS n_ahead, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT row_id, place, word, n_ahead = 35 AND count(*) OVER (PARTITION BY phrase) > 1 AS is_repeated FROM windows
), kept AS (
    SELECT * FROM judged QUALIFY NOT bool_or(is_repeated) OVER (PARTITION BY row_id ORDER BY place ROWS 34 PRECEDING)
), rests AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN rests USING (row_id)
