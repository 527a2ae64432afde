WITH
-- include publishing/roster
SELECT change_set_id, cancer_study_identifier, patient_id AS patient_stable_id,
    patient_key AS internal_id, attr_id, attr_value
FROM patient_values JOIN patients USING (study, patient_id)
