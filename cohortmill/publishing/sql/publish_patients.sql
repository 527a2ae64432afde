WITH
-- include publishing/roster
SELECT study AS cancer_study_identifier, patient_id AS stable_id, patient_key AS internal_id,
    introduced_by AS change_set_id
FROM patients
