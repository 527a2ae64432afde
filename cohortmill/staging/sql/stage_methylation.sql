WITH
-- include staging/uploaded_files
SELECT meta_path, first_id AS hugo_symbol, entrez_gene_id, label AS sample_id,
    as_float AS gene_value
FROM observations WHERE genetic_alteration_type = 'METHYLATION'
