WITH
-- include publishing/roster
SELECT cancer_study_identifier, conflict, entity_id, attr_id,
    count(DISTINCT attr_value) AS distinct_values, min(attr_value) AS lowest_value,
    max(attr_value) AS highest_value
FROM (
    SELECT cancer_study_identifier, 'patient_value' AS conflict, patient_id AS entity_id, attr_id,
        attr_value
    FROM patient_values
    UNION ALL SELECT study, 'sample_value', sample_id, attr_id, attr_value FROM sample_values
    UNION ALL SELECT study, 'sample_patient', sample_id, 'PATIENT_ID', patient_id FROM sample_values
        WHERE patient_id != ''
)
WHERE entity_id != '' GROUP BY 1, 2, 3, 4 HAVING distinct_values >= 2
