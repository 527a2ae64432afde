WITH
-- include publishing/roster
SELECT cancer_study_identifier, patient_id, attr_id, attr_value, change_set_id,
    count(DISTINCT turn) OVER cell AS versions
FROM patient_values
WINDOW cell AS (PARTITION BY study, patient_id, attr_id)
QUALIFY row_number() OVER (cell ORDER BY turn DESC, attr_value DESC NULLS LAST) = 1
