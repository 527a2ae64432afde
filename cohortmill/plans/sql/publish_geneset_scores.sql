WITH
-- include plans/imported_roster
, set_cells AS (FROM profiled_cells WHERE staging_table = 'geneset')
SELECT change_set_id, cancer_study_identifier, stable_id AS profile_stable_id,
    first_id AS geneset_id, patient_stable_id, sample_stable_id, sample_type, as_double AS score,
    (SELECT min(p.as_double) FROM set_cells p
        WHERE p.datatype = 'P-VALUE' AND p.turn = c.turn AND p.study = c.study
            AND p.first_id = c.first_id AND p.label = c.label) AS p_value
FROM set_cells c
JOIN sample_names s ON s.study = c.study AND sample_stable_id = label AND since <= turn
WHERE datatype = 'GSVA-SCORE'
