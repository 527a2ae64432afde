live_molecular_rows AS (
    FROM (
        SELECT 'staged_maf' AS table_name, stage_meta_id, tumor_sample_barcode AS sample_id
        FROM staged_maf
        UNION ALL
        SELECT 'staged_structural_variants', stage_meta_id, sample_id
            FROM staged_structural_variants
        UNION ALL
        SELECT 'staged_gene_values', stage_meta_id, sample_id FROM staged_gene_values
    )
    JOIN live USING (stage_meta_id)
    LEFT JOIN sample_ids USING (study, sample_id)
)
