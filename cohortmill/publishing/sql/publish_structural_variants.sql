WITH
-- include publishing/roster
SELECT change_set_id, cancer_study_identifier, patient_id AS patient_stable_id,
    v.sample_id AS sample_stable_id, sample_type, sample_key AS sample_id, sv_status,
    COLUMNS('^site[12]_(entrez_gene_id|chromosome|position)$'), ncbi_build, event_info, dna_support,
    rna_support, annotation
FROM staged_structural_variants v
JOIN live USING (stage_meta_id)
JOIN samples USING (study, sample_id)
WHERE since <= turn
