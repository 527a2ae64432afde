WITH
-- include staging/uploaded_files
SELECT meta_path, texts['hugo_symbol'] AS hugo_symbol, wholes['entrez_gene_id'] AS entrez_gene_id,
    texts['tumor_sample_barcode'] AS sample_id, texts['fusion'] AS fusion, texts['frame'] AS frame
FROM descriptors JOIN record_rows USING (data_path)
WHERE genetic_alteration_type = 'FUSION' AND datatype = 'FUSION' AND NOT is_mutsig
