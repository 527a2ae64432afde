WITH
-- include publishing/roster
, additions AS (
    SELECT DISTINCT live.change_set_id, study, live.turn
    FROM live JOIN studies USING (study) WHERE live.turn > since
)
SELECT change_set_id, study AS cancer_study_identifier,
    (SELECT count(*) FROM patients WHERE study = a.study AND since = a.turn) AS new_patients,
    (SELECT count(DISTINCT patient_id) FROM patient_values JOIN patients USING (study, patient_id)
        WHERE study = a.study AND turn = a.turn AND since < turn) AS reused_patients,
    (SELECT count(*) FROM samples WHERE study = a.study AND since = a.turn) AS new_samples,
    (SELECT count(*) FROM profiles WHERE study = a.study AND turn = a.turn) AS new_profiles,
    (SELECT count(*) FROM patient_values
        WHERE study = a.study AND turn = a.turn) AS appended_values,
    (SELECT count(*) FROM placed_maf WHERE study = a.study AND turn = a.turn) AS placed_maf_rows,
    (SELECT count(*) FROM live_maf LEFT JOIN sample_ids USING (study, sample_id)
        WHERE study = a.study AND turn = a.turn AND (since <= turn) IS NOT TRUE) AS dropped_maf_rows
FROM additions a
