WITH
-- include staging/uploaded_files
SELECT meta_path, meta_key, meta_value FROM properties
