WITH
-- include staging/uploaded_files
SELECT meta_path, first_id AS patient_id, label AS attr_id, cell AS attr_value
FROM observations WHERE staging_table = 'patient_values'
