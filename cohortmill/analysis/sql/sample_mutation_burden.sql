WITH
-- include publishing/roster
, variants AS (
    SELECT study, sample_id, chromosome, start_position, end_position, reference_allele,
        tumor_seq_allele2,
        max(t_alt_count / nullif(t_alt_count::BIGINT + t_ref_count, 0))
            FILTER (t_alt_count >= 0 AND t_ref_count >= 0) AS fraction
    FROM non_silent_calls GROUP BY ALL
)
SELECT study AS cancer_study_identifier, sample_id, count(chromosome) AS variants,
    median(fraction) AS median_fraction
FROM sample_ids LEFT JOIN variants USING (study, sample_id) GROUP BY ALL
