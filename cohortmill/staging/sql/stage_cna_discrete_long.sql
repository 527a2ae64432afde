WITH
-- include staging/uploaded_files
SELECT meta_path, texts['hugo_symbol'] AS hugo_symbol, wholes['entrez_gene_id'] AS entrez_gene_id,
    texts['sample_id'] AS sample_id, TRY_CAST(wholes['value'] AS TINYINT) AS cna_value,
    coalesce(array_to_string([
        name || '=' || texts[name] FOR name IN list_sort(map_keys(texts))
        IF name NOT IN ('hugo_symbol', 'entrez_gene_id', 'sample_id', 'value')
    ], chr(9)), '') AS other
FROM records WHERE staging_table = 'cna_discrete'
