WITH
-- include staging/uploaded_files
SELECT meta_path, texts['hugo_symbol'] AS hugo_symbol, wholes['entrez_gene_id'] AS entrez_gene_id,
    texts['sample_id'] AS sample_id, texts['driver'] AS driver,
    texts['driver_annotation'] AS driver_annotation, texts['driver_tiers'] AS driver_tiers,
    texts['driver_tiers_annotation'] AS driver_tiers_annotation
FROM descriptors d JOIN record_rows r ON r.data_path = d.paths['annotations_filename']
WHERE NOT is_mutsig
