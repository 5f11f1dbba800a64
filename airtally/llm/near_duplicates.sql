WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM {{lower_cased_documents}}),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 2], ' ')
                                    FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT src, dst
    FROM (SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
