WITH
-- include publishing/roster
SELECT study AS cancer_study_identifier, patient_id AS patient_stable_id, sample_id AS stable_id,
    sample_type, sample_key AS internal_id, patient_key AS patient_id, introduced_by
        AS change_set_id
FROM samples
