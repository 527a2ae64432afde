WITH
-- include analysis/expression_cells
SELECT stage_meta_id, a.hugo_symbol AS gene_a, b.hugo_symbol AS gene_b, count(*) AS samples,
    corr(a.cell, b.cell) AS correlation
FROM cells a JOIN cells b USING (stage_meta_id, sample_id)
WHERE a.hugo_symbol < b.hugo_symbol
GROUP BY 1, 2, 3
HAVING samples >= 10 AND min(a.cell) < max(a.cell) AND min(b.cell) < max(b.cell)
    AND abs(correlation) >= 0.7
