WITH
-- include publishing/roster
, cells AS (
    SELECT stage_meta_id, study, hugo_symbol AS expressed_symbol, sample_id,
        avg(gene_value::DOUBLE) AS cell
    FROM staged_gene_values JOIN live USING (stage_meta_id) JOIN sample_ids USING (study, sample_id)
    WHERE since <= turn AND genetic_alteration_type = 'MRNA_EXPRESSION' AND hugo_symbol != ''
        AND isfinite(gene_value)
    GROUP BY ALL
),
carriers AS (
    SELECT study, hugo_symbol AS mutated_symbol, list(DISTINCT sample_id) AS ids
    FROM non_silent_calls GROUP BY ALL HAVING len(ids) >= 5
),
sides AS (
    SELECT stage_meta_id, mutated_symbol, expressed_symbol,
        list_contains(ids, sample_id) AS is_mutated, count(*) AS n, avg(cell) AS mean,
        if(min(cell) = max(cell), 0, var_samp(cell) / count(*)) AS error
    FROM cells JOIN carriers USING (study) GROUP BY ALL HAVING n >= 5
),
tested AS (
    SELECT stage_meta_id, mutated_symbol, expressed_symbol, a.n AS mutated_samples,
        b.n AS other_samples, a.mean AS inside, b.mean AS outside,
        (a.mean - b.mean) / sqrt(nullif(a.error + b.error, 0)) AS t
    FROM sides a JOIN sides b USING (stage_meta_id, mutated_symbol, expressed_symbol)
    WHERE a.is_mutated AND NOT b.is_mutated
)
SELECT * EXCLUDE (inside, outside, t), if(abs(inside) < 1e-9, 0, inside) AS mutated_mean,
    if(abs(outside) < 1e-9, 0, outside) AS other_mean, if(abs(t) < 1e-9, 0, t) AS t_statistic
FROM tested
