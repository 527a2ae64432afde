WITH
-- include publishing/roster
, lists AS (
    SELECT * EXCLUDE (other), other['case_list_name'] AS name,
        [trim(e, ' ') FOR e IN string_split(other['case_list_ids'], chr(9)) IF trim(e, ' ') != '']
            AS entries
    FROM live_meta
)
SELECT change_set_id, cancer_study_identifier, patient_id AS patient_stable_id,
    s.sample_id AS sample_stable_id, sample_type, stable_id, name,
    list_position(entries, s.sample_id)::BIGINT AS list_position, sample_key AS sample_id
FROM lists JOIN samples s USING (study)
WHERE since <= turn AND list_contains(entries, s.sample_id)
