WITH
-- include staging/uploaded_files
SELECT meta_path, coalesce(staging_table, '') AS staging_table, coalesce(layout, '') AS layout,
    data_path, outcome
FROM routed
