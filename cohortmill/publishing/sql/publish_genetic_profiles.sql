WITH
-- include publishing/roster
SELECT cancer_study_identifier, stable_id, genetic_profile_id, change_set_id,
    genetic_alteration_type, other['generic_assay_type'] AS generic_assay_type, datatype,
    other['profile_name'] AS name, other['description'] AS description,
    if(other['show_profile_in_analysis_tab'] = 'true', 1, 0) AS show_profile_in_analysis_tab,
    if(isfinite(threshold), threshold, NULL) AS pivot_threshold, other['sort_order'] AS sort_order,
    if(other['patient_level'] IN ('true', '1'), 1, 0) AS patient_level
FROM (
    SELECT *, TRY_CAST(regexp_extract(other['pivot_threshold'],
        '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) AS threshold
    FROM profiles
)
