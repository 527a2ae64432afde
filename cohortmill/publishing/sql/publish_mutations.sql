WITH
-- include publishing/roster
SELECT change_set_id, cancer_study_identifier, stable_id AS profile_stable_id,
    patient_id AS patient_stable_id, tumor_sample_barcode AS sample_stable_id, sample_type,
    entrez_gene_id, chr, start_position, end_position, reference_allele, mutation_type,
    mutation_event_id, genetic_profile_id, sample_key AS sample_id, center, sequencer,
    mutation_status, validation_status, COLUMNS('allele[12]$|^matched_norm'), verification_status,
    COLUMNS('^(sequencing_phase|sequence_source|validation_method|score|bam_file)$'),
    COLUMNS('^t_(.*_count)$') AS 'tumor_\1', COLUMNS('^n_(.*_count)$') AS 'normal_\1',
    hgvsp_short AS amino_acid_change
FROM mutations
