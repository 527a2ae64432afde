WITH
-- include staging/uploaded_files
SELECT meta_path, first_id AS patient_id, second_id AS sample_id, label AS attr_id,
    cell AS attr_value
FROM observations WHERE staging_table = 'sample_values'
