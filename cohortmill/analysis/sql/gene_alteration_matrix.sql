WITH
-- include publishing/roster
, alterations AS (
    SELECT study, turn, sample_id, hugo_symbol, 'mutation' AS kind FROM non_silent_calls
    UNION ALL
    SELECT study, turn, sample_id, hugo_symbol, if(gene_value = 2, 'gain', 'loss')
    FROM staged_gene_values JOIN live USING (stage_meta_id)
    WHERE genetic_alteration_type = 'COPY_NUMBER_ALTERATION'
        AND datatype IN ('DISCRETE', 'DISCRETE_LONG') AND abs(gene_value) = 2
    UNION ALL
    SELECT study, turn, sample_id, unnest([site1_hugo_symbol, site2_hugo_symbol]), 'break'
    FROM staged_structural_variants JOIN live USING (stage_meta_id)
)
SELECT study AS cancer_study_identifier, sample_id, hugo_symbol,
    bool_or(kind = 'mutation') AS mutated, bool_or(kind = 'gain') AS amplified,
    bool_or(kind = 'loss') AS deleted, bool_or(kind = 'break') AS rearranged
FROM alterations JOIN sample_ids USING (study, sample_id)
WHERE since <= turn AND hugo_symbol != '' GROUP BY ALL
