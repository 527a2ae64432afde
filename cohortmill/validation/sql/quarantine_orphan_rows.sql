WITH
-- include publishing/roster
,
-- include validation/live_molecular_rows
, letters(small, capital) AS (VALUES ('abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))
SELECT *, count(*) AS orphan_rows
FROM (
    SELECT table_name, stage_meta_id, sample_id, cancer_study_identifier,
        CASE
            WHEN sample_id = '' THEN 'blank'
            WHEN since > turn THEN 'late'
            WHEN EXISTS (FROM sample_values v WHERE v.study = r.study AND v.sample_id = r.sample_id)
                THEN 'no_patient'
            WHEN EXISTS (FROM samples s, letters WHERE s.study = r.study AND s.since <= r.turn
                AND translate(trim(s.sample_id, ' '), small, capital)
                    = translate(trim(r.sample_id, ' '), small, capital)) THEN 'misspelt'
            ELSE 'unlisted'
        END AS reason
    FROM live_molecular_rows r WHERE since IS NULL OR since > turn
)
GROUP BY ALL
