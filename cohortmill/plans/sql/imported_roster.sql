-- Common table expressions for the uploads, taken as staged tables, and what they introduce.
-- include staging/uploaded_files
, change_set_log AS (
    SELECT upload AS change_set_id, 'FINISHED_STAGING' AS status, 0 AS logged_at
        FROM finished_uploads
),
staged_meta AS (
    SELECT meta_path AS stage_meta_id, props['cancer_study_identifier'] AS cancer_study_identifier,
        genetic_alteration_type, datatype, props['stable_id'] AS stable_id, props AS other,
        upload AS change_set_id
    FROM descriptors
),
staged_patient_values AS (
    SELECT meta_path AS stage_meta_id, first_id AS patient_id
    FROM observations WHERE staging_table = 'patient_values'
),
staged_sample_values AS (
    SELECT meta_path AS stage_meta_id, first_id AS patient_id, second_id AS sample_id,
        label AS attr_id, cell AS attr_value
    FROM observations WHERE staging_table = 'sample_values'
),
staged_maf AS (
    SELECT meta_path AS stage_meta_id, texts['hugo_symbol'] AS hugo_symbol,
        wholes['entrez_gene_id'] AS entrez_gene_id, texts['chromosome'] AS chromosome,
        unsigned['start_position'] AS start_position, unsigned['end_position'] AS end_position,
        texts['reference_allele'] AS reference_allele,
        texts['variant_classification'] AS variant_classification,
        texts['tumor_sample_barcode'] AS tumor_sample_barcode
    FROM records WHERE staging_table = 'maf'
),
-- include publishing/roster
, live_records AS (
    SELECT l.*, staging_table, line_no, texts, wholes, unsigned, floats, doubles
    FROM records JOIN live l ON stage_meta_id = meta_path
),
live_cells AS (
    SELECT l.*, staging_table, first_id, label, cell, as_float, as_double
    FROM observations JOIN live l ON stage_meta_id = meta_path
),
profiled_cells AS (
    SELECT c.*, coalesce(p.other['patient_level'] IN ('true', '1'), false) AS of_patients
    FROM live_cells c JOIN profiles p USING (study, stable_id, genetic_alteration_type, datatype)
    WHERE p.turn <= c.turn AND first_id IS NOT NULL
),
sample_names AS (
    SELECT study, since, sample_key, patient_id AS patient_stable_id,
        sample_id AS sample_stable_id, sample_type
    FROM samples
)
