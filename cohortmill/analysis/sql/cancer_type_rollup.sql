WITH RECURSIVE
-- include publishing/roster
,
-- include analysis/type_paths
, typed AS (
    SELECT other['type_of_cancer'] AS type_of_cancer,
        (SELECT count(*) FROM patients WHERE study = s.study) AS size
    FROM studies s WHERE other['type_of_cancer'] != ''
)
SELECT type_of_cancer, count(*) AS studies, count(*) FILTER (is_own) AS direct_studies,
    sum(size)::BIGINT AS patients
FROM (
    SELECT *, true AS is_own FROM typed
    UNION ALL SELECT ancestor, size, false FROM typed JOIN paths USING (type_of_cancer)
)
GROUP BY type_of_cancer
