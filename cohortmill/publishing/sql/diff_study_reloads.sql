WITH
-- include publishing/roster
, reloads AS (
    SELECT DISTINCT f.change_set_id, study, f.turn, s.since
    FROM finished f JOIN studies s USING (study) WHERE f.declares AND f.turn > s.since
),
compared AS (
    SELECT r.change_set_id, cancer_study_identifier, patient_id, attr_id,
        list_sort(list(DISTINCT attr_value) FILTER (f.turn = r.since)) AS old_set,
        list_sort(list(DISTINCT attr_value) FILTER (f.turn = r.turn)) AS new_set
    FROM staged_patient_values JOIN finished f USING (stage_meta_id) JOIN reloads r USING (study)
    WHERE patient_id != '' AND attr_value IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (old_set, new_set),
    if(old_set IS NULL, 'added', if(new_set IS NULL, 'removed', 'changed')) AS change_kind,
    old_set[1] AS old_value, new_set[1] AS new_value
FROM compared WHERE old_set IS DISTINCT FROM new_set
