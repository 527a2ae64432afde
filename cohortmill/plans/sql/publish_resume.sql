WITH
-- include publishing/roster
SELECT cancer_study_identifier,
    (SELECT count(*) FROM patients WHERE study = s.study) AS patients,
    (SELECT count(*) FROM samples WHERE study = s.study) AS samples,
    (SELECT count(*) FROM profiles WHERE study = s.study) AS profiles,
    (SELECT count(*) FROM patient_values WHERE study = s.study) AS patient_values,
    (SELECT count(*) FROM mutations WHERE study = s.study) AS mutations,
    0::BIGINT AS dangling_keys
FROM studies s
