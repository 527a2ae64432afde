WITH RECURSIVE
-- include publishing/roster
,
-- include analysis/sample_links
, reach(a, b, size) AS (
    SELECT a, b, size FROM sample_links
    UNION
    SELECT r.a, l.b, l.size FROM reach r JOIN sample_links l ON l.a = r.b
)
SELECT a.study AS cancer_study_identifier, a.id AS sample_id, kept.study AS kept_study,
    kept.id AS kept_sample_id, group_size
FROM (SELECT a, first(b ORDER BY size DESC, b) AS kept, count(*) AS group_size
    FROM reach GROUP BY a)
WHERE group_size > 1
