WITH
-- include publishing/roster
SELECT cancer_study_identifier, entrez_gene_id, hugo_gene_symbol,
    count(DISTINCT sample_id) AS mutated_samples, study_samples,
    mutated_samples / study_samples AS frequency,
    row_number() OVER (PARTITION BY cancer_study_identifier
        ORDER BY mutated_samples DESC, entrez_gene_id) AS gene_rank
FROM mutations
JOIN (SELECT study, count(*) AS study_samples FROM sample_ids GROUP BY study) USING (study)
WHERE genetic_alteration_type = 'MUTATION_EXTENDED' AND entrez_gene_id IS NOT NULL
GROUP BY 1, 2, 3, study_samples
