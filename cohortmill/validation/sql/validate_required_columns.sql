WITH
-- include staging/uploaded_files
, required AS (
    SELECT staging_table, unnest(names) AS column_name FROM (VALUES
        ('maf', ['hugo_symbol', 'ncbi_build', 'chromosome', 'variant_classification',
            'reference_allele', 'tumor_seq_allele2', 'tumor_sample_barcode', 'hgvsp_short']),
        ('structural_variant', ['sample_id', 'sv_status', 'ncbi_build']),
        ('cna_discrete', ['sample_id', 'value']),
        ('cna_segments', ['id']),
        ('timeline', ['patient_id']),
        ('gistic', ['chromosome']),
        ('mutsig', ['rank', 'gene'])
    ) AS tables(staging_table, names)
)
SELECT meta_path, column_name, staging_table, list_contains(record_names, column_name) AS in_header,
    count(line_no) AS data_rows, count(line_no) - count(texts[column_name]) AS blank_rows
FROM routed
JOIN required USING (staging_table)
LEFT JOIN (SELECT meta_path, line_no, texts FROM records) USING (meta_path)
WHERE layout = 'record' AND outcome = 'ok' AND header IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING blank_rows > 0 OR NOT in_header
