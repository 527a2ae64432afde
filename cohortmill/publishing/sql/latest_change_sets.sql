SELECT cancer_study_identifier, arg_max(change_set_id, (logged_at, change_set_id)) AS change_set_id,
    max(logged_at) AS finished_at, count(DISTINCT change_set_id) AS change_sets
FROM staged_meta JOIN change_set_log USING (change_set_id)
WHERE status = 'FINISHED_STAGING' AND cancer_study_identifier != ''
GROUP BY cancer_study_identifier
