-- Without stage_meta_id, which is new in every run.
WITH
-- include staging/uploaded_files
SELECT meta_path, upload AS change_set_id,
    coalesce(props['cancer_study_identifier'], '') AS cancer_study_identifier,
    genetic_alteration_type, datatype, coalesce(props['stable_id'], '') AS stable_id, data_path,
    coalesce(other, '') AS other
FROM descriptors
LEFT JOIN (
    SELECT meta_path, string_agg(meta_key || '=' || meta_value, chr(10) ORDER BY meta_key) AS other
    FROM properties
    WHERE meta_key NOT IN (
        'cancer_study_identifier', 'genetic_alteration_type', 'datatype', 'stable_id',
            'data_filename')
    GROUP BY meta_path
) USING (meta_path)
