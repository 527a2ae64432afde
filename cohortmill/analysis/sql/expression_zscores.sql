WITH
-- include analysis/expression_cells
SELECT stage_meta_id, hugo_symbol, sample_id,
    CASE WHEN min(cell) OVER gene < max(cell) OVER gene
        THEN round((cell - avg(cell) OVER gene) / stddev_samp(cell) OVER gene, 6) + 0 END AS zscore
FROM cells WINDOW gene AS (PARTITION BY stage_meta_id, hugo_symbol)
