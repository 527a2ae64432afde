WITH
-- include publishing/roster
SELECT change_set_id, target_table, count(*) AS rows_added
FROM (
    SELECT change_set_id, 'type_of_cancer' AS target_table
        FROM staged_cancer_types JOIN finished USING (stage_meta_id)
    UNION ALL SELECT change_set_id, 'cancer_study' FROM studies
    UNION ALL SELECT introduced_by, 'patient' FROM patients
    UNION ALL SELECT introduced_by, 'sample' FROM samples
    UNION ALL SELECT change_set_id, 'genetic_profile' FROM profiles
    UNION ALL SELECT change_set_id, 'clinical_attribute_meta'
        FROM staged_attributes JOIN live USING (stage_meta_id)
    UNION ALL SELECT change_set_id, 'clinical_patient' FROM patient_values
    UNION ALL SELECT change_set_id, 'clinical_sample'
        FROM sample_values JOIN samples USING (study, patient_id, sample_id) WHERE since <= turn
    UNION ALL SELECT any_value(change_set_id), 'mutation_event'
        FROM matched_maf GROUP BY mutation_event_id
    UNION ALL SELECT change_set_id, 'mutation' FROM mutations
)
GROUP BY ALL
