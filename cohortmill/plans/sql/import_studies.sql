WITH
-- include plans/imported_roster
SELECT cancer_study_identifier, change_set_id, other['type_of_cancer'] AS type_of_cancer_id,
    (SELECT count(*) FROM patients WHERE study = s.study) AS patients,
    (SELECT count(*) FROM samples WHERE study = s.study) AS samples,
    (SELECT count(*) FROM profiles WHERE study = s.study) AS profiles,
    (SELECT count(*) FROM mutations WHERE study = s.study) AS mutations
FROM studies s
