WITH
-- include staging/uploaded_files
SELECT meta_path, nullif(cells[1], '') AS type_of_cancer, nullif(cells[2], '') AS cancer_name,
    nullif(cells[3], '') AS dedicated_color, nullif(cells[4], '') AS short_name,
    nullif(cells[5], '') AS parent_type_of_cancer
FROM routed JOIN kept_lines USING (data_path) WHERE staging_table = 'cancer_type'
