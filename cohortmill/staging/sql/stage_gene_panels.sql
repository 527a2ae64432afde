WITH
-- include staging/uploaded_files
SELECT meta_path, first_id AS sample_id, label AS profile_id, cell AS panel_id
FROM observations WHERE staging_table = 'gene_panel'
