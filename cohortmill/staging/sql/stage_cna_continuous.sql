WITH
-- include staging/uploaded_files
SELECT meta_path, datatype, first_id AS hugo_symbol, entrez_gene_id, label AS sample_id,
    as_float AS gene_value
FROM observations WHERE staging_table = 'cna_continuous'
