WITH
-- include staging/uploaded_files
,
-- include analysis/valid_segments
, peaks AS (
    SELECT DISTINCT folder, genetic_alteration_type, texts['chromosome'] AS chromosome,
        unsigned['peak_start'] AS peak_start, unsigned['peak_end'] AS peak_end
    FROM records WHERE staging_table = 'gistic' AND chromosome IS NOT NULL
        AND peak_start <= peak_end
)
SELECT p.*, count(DISTINCT sample_id) AS samples,
    count(DISTINCT sample_id) FILTER (seg_mean >= 2e-1) AS gained_samples,
    count(DISTINCT sample_id) FILTER (seg_mean <= -2e-1) AS lost_samples
FROM peaks p
LEFT JOIN segments s ON s.folder = p.folder AND chrom = chromosome
    AND loc_start <= peak_end AND loc_end >= peak_start
GROUP BY ALL
