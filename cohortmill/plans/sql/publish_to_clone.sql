WITH reordered_log AS (
    SELECT change_set_id, status,
        (NOT bool_or(status = 'FINISHED_PUBLISHING') OVER (PARTITION BY change_set_id))
            AS is_pending,
        (is_pending, log.logged_at) AS logged_at
    FROM change_set_log log
)
SELECT * FROM (
WITH change_set_log AS (FROM reordered_log),
-- include publishing/roster
SELECT target_table, count(*) FILTER (NOT is_pending) AS base_rows,
    count(*) FILTER (is_pending) AS added_rows,
    if(added_rows > 0, base_rows + 1, NULL) AS first_new_id,
    if(added_rows > 0, base_rows + added_rows, NULL) AS last_new_id
FROM (
    SELECT 'cancer_study' AS target_table, change_set_id FROM studies
    UNION ALL SELECT 'patient', introduced_by FROM patients
    UNION ALL SELECT 'sample', introduced_by FROM samples
    UNION ALL SELECT 'genetic_profile', change_set_id FROM profiles
    UNION ALL SELECT unnest(['cancer_study', 'patient', 'sample', 'genetic_profile']), NULL
)
LEFT JOIN (SELECT DISTINCT change_set_id, is_pending FROM reordered_log) USING (change_set_id)
GROUP BY target_table
)
