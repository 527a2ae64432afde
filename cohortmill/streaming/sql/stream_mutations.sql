WITH
-- include publishing/roster
SELECT change_set_id, cancer_study_identifier, stable_id AS profile_stable_id,
    sample_id AS sample_stable_id, entrez_gene_id, chr, start_position, end_position,
    reference_allele, mutation_type, hgvsp_short AS amino_acid_change, mutation_event_id
FROM mutations
