WITH
-- include staging/uploaded_files
SELECT meta_path, first_id AS composite_element_ref, label AS sample_id, as_float AS protein_value
FROM observations WHERE staging_table = 'protein_level'
