-- Common table expressions for the queue, and for what its change sets introduce.
queue AS (
    SELECT change_set_id, row_number() OVER (ORDER BY min(logged_at), change_set_id) AS turn
    FROM change_set_log WHERE status = 'FINISHED_STAGING' GROUP BY change_set_id
),
finished AS (
    SELECT *, cancer_study_identifier AS study, map_contains(other, 'type_of_cancer') AS declares,
        count(*) FILTER (map_contains(other, 'type_of_cancer'))
            OVER (PARTITION BY change_set_id, cancer_study_identifier) AS declarations
    FROM staged_meta JOIN queue USING (change_set_id)
),
studies AS (
    SELECT *, turn AS since, row_number() OVER (ORDER BY turn, study) AS cancer_study_id
    FROM (
        FROM finished WHERE declares AND declarations = 1 AND study != ''
        QUALIFY turn = min(turn) OVER (PARTITION BY study)
    )
),
live_meta AS (
    SELECT f.* FROM finished f JOIN studies s USING (study)
    WHERE f.turn = s.since OR f.turn > s.since AND f.declarations = 0
),
live AS (SELECT * EXCLUDE (other) FROM live_meta),
profiles AS (
    SELECT *, row_number() OVER (ORDER BY turn, study, stable_id) AS genetic_profile_id
    FROM (
        FROM live_meta
        WHERE map_contains(other, 'profile_name') AND stable_id != '' AND datatype != ''
            AND genetic_alteration_type NOT IN ('', 'CLINICAL', 'CANCER_TYPE')
        QUALIFY row_number() OVER (PARTITION BY study, stable_id ORDER BY turn, stage_meta_id) = 1
    )
),
patient_values AS (FROM staged_patient_values JOIN live USING (stage_meta_id)
    WHERE patient_id != ''),
patients AS (
    SELECT study, patient_id, min(turn) AS since, arg_min(change_set_id, turn) AS introduced_by,
        row_number() OVER (ORDER BY min(turn), study, patient_id) AS patient_key
    FROM patient_values GROUP BY study, patient_id
),
sample_values AS (FROM staged_sample_values JOIN live USING (stage_meta_id)),
samples AS (
    SELECT *, row_number() OVER (ORDER BY since, study, patient_id, sample_id,
        sample_type NULLS FIRST)
        AS sample_key
    FROM (
        SELECT DISTINCT study, patient_id, patient_key, sample_id, turn AS since,
            change_set_id AS introduced_by,
            unnest(coalesce(list(attr_value) FILTER (attr_id = 'SAMPLE_TYPE'), [NULL]))
                AS sample_type
        FROM (
            FROM sample_values JOIN patients USING (study, patient_id)
            WHERE since <= turn AND sample_id != ''
            QUALIFY turn = min(turn) OVER (PARTITION BY study, patient_id, sample_id)
        )
        GROUP BY study, patient_id, patient_key, sample_id, turn, change_set_id
    )
),
sample_ids AS (SELECT study, sample_id, min(since) AS since FROM samples GROUP BY ALL),
live_maf AS (
    SELECT *, tumor_sample_barcode AS sample_id FROM staged_maf JOIN live USING (stage_meta_id)
),
placed_maf AS (
    SELECT m.* FROM live_maf m JOIN sample_ids USING (study, sample_id) WHERE since <= turn
),
non_silent_calls AS (
    FROM placed_maf
    WHERE genetic_alteration_type = 'MUTATION_EXTENDED' AND hugo_symbol != ''
        AND variant_classification != 'Silent'
),
matched_maf AS (
    SELECT m.* REPLACE (g.entrez_gene_id AS entrez_gene_id), g.hugo_gene_symbol,
        chromosome AS chr, variant_classification AS mutation_type,
        dense_rank() OVER (ORDER BY turn, g.entrez_gene_id NULLS FIRST, chromosome,
            start_position NULLS FIRST, end_position NULLS FIRST, reference_allele,
            variant_classification) AS mutation_event_id
    FROM placed_maf m
    LEFT JOIN gene g ON g.hugo_gene_symbol = m.hugo_symbol OR g.entrez_gene_id = m.entrez_gene_id
),
mutations AS (
    SELECT m.*, p.genetic_profile_id, s.patient_id, s.sample_type, s.sample_key, s.introduced_by
    FROM matched_maf m
    JOIN profiles p USING (study, stable_id, genetic_alteration_type, datatype)
    JOIN samples s USING (study, sample_id)
    WHERE p.turn <= m.turn AND s.since <= m.turn
)
