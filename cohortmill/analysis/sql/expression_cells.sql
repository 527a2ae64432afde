cells AS (
    SELECT stage_meta_id, hugo_symbol, sample_id, avg(gene_value::DOUBLE) AS cell
    FROM staged_gene_values JOIN staged_meta USING (stage_meta_id)
    WHERE genetic_alteration_type = 'MRNA_EXPRESSION' AND datatype = 'CONTINUOUS'
        AND hugo_symbol != '' AND sample_id != '' AND isfinite(gene_value)
    GROUP BY ALL
)
