WITH
-- include staging/uploaded_files
SELECT meta_path, first_id AS hugo_symbol, entrez_gene_id, label AS sample_id,
    as_tinyint AS cna_value
FROM observations WHERE staging_table = 'cna_discrete'
