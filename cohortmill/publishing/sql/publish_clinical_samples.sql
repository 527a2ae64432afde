WITH
-- include publishing/roster
SELECT change_set_id, cancer_study_identifier, patient_id AS patient_stable_id,
    sample_id AS sample_stable_id, sample_type, sample_key AS internal_id, attr_id, attr_value
FROM sample_values JOIN samples USING (study, patient_id, sample_id) WHERE since <= turn
