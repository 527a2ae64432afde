SELECT change_set_id, type_of_cancer AS type_of_cancer_id, cancer_name AS name, dedicated_color,
    short_name, parent_type_of_cancer AS parent
FROM staged_cancer_types JOIN staged_meta USING (stage_meta_id)
WHERE change_set_id IN (SELECT change_set_id FROM change_set_log WHERE status = 'FINISHED_STAGING')
