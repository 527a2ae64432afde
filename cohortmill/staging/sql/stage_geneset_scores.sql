WITH
-- include staging/uploaded_files
SELECT meta_path, first_id AS geneset_id, label AS sample_id, as_double AS geneset_value
FROM observations WHERE staging_table = 'geneset'
