WITH
-- include publishing/roster
, attributes AS (SELECT DISTINCT study, attr_id FROM patient_values),
cells AS (
    SELECT study, patient_id, attr_id,
        coalesce(string_agg(DISTINCT attr_value, ';' ORDER BY attr_value), 'NA') AS cell
    FROM patients JOIN attributes USING (study)
    LEFT JOIN patient_values USING (study, patient_id, attr_id)
    GROUP BY ALL
    UNION ALL SELECT study, NULL, attr_id, attr_id FROM attributes
)
SELECT study AS cancer_study_identifier,
    row_number() OVER (PARTITION BY study ORDER BY patient_id NULLS FIRST) AS line_no,
    regexp_replace(coalesce(patient_id, 'PATIENT_ID'), '[\t\r\n]', ' ', 'g') || chr(9)
        || string_agg(regexp_replace(cell, '[\t\r\n]', ' ', 'g'), chr(9) ORDER BY attr_id)
            AS line_text
FROM cells GROUP BY study, patient_id
