WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))),
        lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3], words[i + 4], words[i + 5])
    )) AS shingles, len(shingles) AS n_shingles
    FROM split
), held AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, source) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT other, source FROM reached JOIN links USING (doc_id) WHERE source < other
)
SELECT doc_id, n_shingles, min(source) AS component_id FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
