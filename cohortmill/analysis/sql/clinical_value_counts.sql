WITH
-- include publishing/roster
SELECT cancer_study_identifier, attr_id, attr_value, count(DISTINCT patient_id) AS patients,
    study_patients, count(DISTINCT patient_id) / study_patients AS patient_share
FROM patient_values
JOIN (SELECT study, count(*) AS study_patients FROM patients GROUP BY study) USING (study)
WHERE attr_value IS NOT NULL GROUP BY 1, 2, 3, study_patients
