WITH texts AS (
    SELECT row_no, doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM ${lowered_documents}
), items AS (
    SELECT item_id, least(len(words), 13) AS length, words
    FROM (SELECT item_id,
                 regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
          FROM benchmark)
    WHERE len(words) > 0
), windows AS (
    SELECT item_id,
           unnest([array_to_string(words[i:i + length - 1], ' ') FOR i IN range(1, len(words) - length + 2)]) AS phrase
    FROM items
), runs AS (
    SELECT row_no, length, unnest(range(1, len(words) - length + 2)) AS start,
           unnest([array_to_string(words[i:i + length - 1], ' ') FOR i IN range(1, len(words) - length + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT length FROM items)
), hits AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(start, start + length)) AS place
    FROM runs JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words
