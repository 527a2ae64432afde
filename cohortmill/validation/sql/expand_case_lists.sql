WITH
-- include publishing/roster
, lists AS (
    SELECT *, [trim(entry, ' ') FOR entry IN string_split(other['case_list_ids'], chr(9))
        IF trim(entry, ' ') != ''] AS entries
    FROM live_meta
)
SELECT stage_meta_id, sample_id, cancer_study_identifier, stable_id, min(place) AS list_position,
    count(*) AS mentions, coalesce(since <= turn, false) AS is_known
FROM (
    SELECT * EXCLUDE (other, entries), unnest(entries) AS sample_id,
        generate_subscripts(entries, 1) AS place
    FROM lists
)
LEFT JOIN sample_ids USING (study, sample_id)
GROUP BY ALL
