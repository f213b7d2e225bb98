WITH texts AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT is_item, id, row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM places
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, len(run) AS width, array_to_string(run, ' ') AS phrase
    FROM runs WHERE is_item AND len(run) = least(n_words, 13)
), phrases AS (
    SELECT row_no, place, width, array_to_string(run[:width], ' ') AS phrase
    FROM runs, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hit_words AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS hit FROM phrases JOIN windows USING (width, phrase)
), hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
