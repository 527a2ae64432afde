WITH checked AS (
    SELECT stage_meta_id, tumor_sample_barcode AS sample_id,
        NOT EXISTS (FROM gene g
            WHERE hugo_gene_symbol = m.hugo_symbol OR g.entrez_gene_id = m.entrez_gene_id)
                AS no_gene,
        false AS off_scale
    FROM staged_maf m
    UNION ALL
    SELECT stage_meta_id, sample_id, false, gene_value IS NULL
        OR gene_value NOT IN (-2, -1, 0, 1, 2)
    FROM staged_gene_values
)
SELECT change_set_id, count(sample_id) AS checked_rows,
    count(*) FILTER (sample_id = '') AS blank_samples, count(*) FILTER (no_gene) AS unknown_genes,
    count(*) FILTER (off_scale AND datatype IN ('DISCRETE', 'DISCRETE_LONG')) AS bad_copy_numbers,
    blank_samples + unknown_genes + bad_copy_numbers = 0 AS is_clean
FROM (SELECT DISTINCT change_set_id FROM change_set_log WHERE status = 'FINISHED_STAGING')
LEFT JOIN staged_meta USING (change_set_id)
LEFT JOIN checked USING (stage_meta_id)
GROUP BY change_set_id
