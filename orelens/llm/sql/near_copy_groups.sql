WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
words AS (
    SELECT doc_id, len(words) AS total, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(total - 2, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 90 * (one.n_shingles + other.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
