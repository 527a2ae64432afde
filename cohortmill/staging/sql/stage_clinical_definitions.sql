WITH
-- include staging/uploaded_files
SELECT meta_path, split_part(staging_table, '_', 1) AS attr_level, attr_id, display_name,
    description, attr_type, priority
FROM definitions
