WITH
-- include publishing/roster
, required AS (
    SELECT stage_meta_id, 'staged_cancer_types' AS table_name, type_of_cancer
        FROM staged_cancer_types
    UNION ALL BY NAME
    SELECT stage_meta_id, 'staged_attributes' AS table_name, attr_id FROM staged_attributes
    UNION ALL BY NAME
    SELECT stage_meta_id, 'staged_patient_values' AS table_name, patient_id, attr_id
    FROM staged_patient_values
    UNION ALL BY NAME
    SELECT stage_meta_id, 'staged_sample_values' AS table_name, patient_id, sample_id, attr_id
    FROM staged_sample_values
    UNION ALL BY NAME
    SELECT stage_meta_id, 'staged_maf' AS table_name, hugo_symbol, ncbi_build, chromosome,
        variant_classification, reference_allele, tumor_seq_allele2, tumor_sample_barcode,
            hgvsp_short
    FROM staged_maf
    UNION ALL BY NAME
    SELECT stage_meta_id, 'staged_structural_variants' AS table_name, sample_id, sv_status,
        ncbi_build
    FROM staged_structural_variants
    UNION ALL BY NAME
    SELECT stage_meta_id, 'staged_gene_values' AS table_name, sample_id FROM staged_gene_values
),
broken AS (
    SELECT stage_meta_id, table_name, 'blank_required' AS rule, column_name
    FROM (UNPIVOT required ON COLUMNS(* EXCLUDE (stage_meta_id, table_name))
        INTO NAME column_name VALUE cell)
    WHERE cell = ''
    UNION ALL
    SELECT stage_meta_id, 'staged_gene_values', 'cna_range', ''
    FROM staged_gene_values JOIN staged_meta USING (stage_meta_id)
    WHERE datatype IN ('DISCRETE', 'DISCRETE_LONG')
        AND (gene_value IS NULL OR gene_value NOT IN (-2, -1, 0, 1, 2))
    UNION ALL
    SELECT stage_meta_id, 'staged_maf', if(matches = 0, 'unknown_gene', 'ambiguous_gene'), ''
    FROM (
        SELECT stage_meta_id, (SELECT count(*) FROM gene g
            WHERE hugo_gene_symbol = m.hugo_symbol OR g.entrez_gene_id = m.entrez_gene_id)
                AS matches
        FROM staged_maf m
    )
    WHERE matches != 1
    UNION ALL
    SELECT stage_meta_id, table_name, 'not_live', ''
        FROM required ANTI JOIN live USING (stage_meta_id)
    WHERE table_name != 'staged_cancer_types'
    UNION ALL
    SELECT stage_meta_id, 'staged_sample_values', 'unknown_patient', ''
    FROM sample_values v
    ANTI JOIN patients p ON p.study = v.study AND p.patient_id = v.patient_id AND since <= turn
    UNION ALL
    SELECT stage_meta_id, table_name, 'unknown_sample', ''
    FROM required r JOIN live USING (stage_meta_id)
    ANTI JOIN samples s ON s.study = live.study AND since <= turn
        AND s.sample_id = coalesce(r.sample_id, tumor_sample_barcode)
    WHERE table_name IN ('staged_maf', 'staged_structural_variants', 'staged_gene_values')
)
SELECT stage_meta_id, table_name, rule, column_name, change_set_id, count(*) AS violations
FROM broken JOIN finished USING (stage_meta_id) GROUP BY ALL
