WITH published AS (
    WITH
-- include publishing/roster
    SELECT study AS cancer_study_identifier, change_set_id AS introduced_by,
        (SELECT list(change_set_id) FROM queue WHERE turn >= (
            SELECT max(turn) FROM finished WHERE study = s.study AND declarations = 1
        )) AS since_reload,
        (SELECT count(*) FROM patients WHERE study = s.study) AS old_patients,
        (SELECT count(*) FROM samples WHERE study = s.study) AS old_samples,
        (SELECT count(*) FROM mutations WHERE study = s.study) AS old_mutations
    FROM studies s
),
remaining_meta AS (
    SELECT m.* FROM staged_meta m JOIN published USING (cancer_study_identifier)
    WHERE list_contains(since_reload, change_set_id)
),
republished AS (
    WITH staged_meta AS (FROM remaining_meta),
-- include publishing/roster
    SELECT study AS cancer_study_identifier, change_set_id,
        (SELECT count(*) FROM patients WHERE study = s.study) AS patients,
        (SELECT count(*) FROM samples WHERE study = s.study) AS samples,
        (SELECT count(*) FROM profiles WHERE study = s.study) AS profiles,
        (SELECT count(*) FROM patient_values WHERE study = s.study) AS patient_values,
        (SELECT count(*) FROM mutations WHERE study = s.study) AS mutations
    FROM studies s
)
SELECT * EXCLUDE (introduced_by, since_reload), change_set_id != introduced_by AS replaced
FROM republished JOIN published USING (cancer_study_identifier)
