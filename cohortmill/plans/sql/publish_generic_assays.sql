WITH
-- include plans/imported_roster
, assay_cells AS (
    SELECT *, min(cell) FILTER (label = 'NAME') OVER (PARTITION BY stage_meta_id, first_id) AS name,
        TRY_CAST(regexp_extract(cell,
            '^[<>]?([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$', 1) AS DOUBLE) AS number
    FROM profiled_cells WHERE staging_table = 'generic_assay'
),
subjects AS (
    SELECT *, sample_stable_id AS label, false AS of_patients FROM sample_names
    UNION ALL BY NAME
    SELECT study, since, patient_id AS patient_stable_id, patient_id AS label, true AS of_patients
    FROM patients
)
SELECT change_set_id, cancer_study_identifier, stable_id AS profile_stable_id,
    first_id AS entity_stable_id, name AS entity_name, patient_stable_id, sample_stable_id,
    sample_type, cell AS assay_value,
    if(datatype = 'LIMIT-VALUE' AND isfinite(number), number, NULL) AS numeric_value,
    if(numeric_value IS NOT NULL AND cell[1] IN ('<', '>'), cell[1], NULL) AS limit_sign
FROM assay_cells JOIN subjects USING (study, label, of_patients)
WHERE since <= turn
