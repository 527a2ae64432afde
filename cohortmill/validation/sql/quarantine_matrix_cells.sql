WITH
-- include staging/uploaded_files
SELECT meta_path, line_no, column_no, staging_table, column_name, cell_text
FROM observations
WHERE cell_text NOT IN ('', 'NA') AND (
    staging_table = 'cna_discrete' AND as_tinyint IS NULL
    OR staging_table = 'geneset' AND as_double IS NULL
    OR staging_table IN ('cna_continuous', 'mrna_expression', 'protein_level') AND as_float IS NULL)
