WITH RECURSIVE sets AS (
    SELECT row_no, doc_id,
           CASE WHEN len(words) < 2 THEN words
                ELSE list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) END AS shingles
    FROM (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ${lowered_documents})
), members AS (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.row_no, b.row_no AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT row_no, doc_id AS reached_id FROM sets
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached_id) AS component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN reached USING (row_no)
GROUP BY row_no, doc_id
