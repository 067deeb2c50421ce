-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, greatest(len(words) - 2, 2)),
            lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM document_words
    WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL),
links AS (
    SELECT src, dst FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n
