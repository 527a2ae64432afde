WITH
-- include publishing/roster
,
-- include validation/live_molecular_rows
SELECT *, shared_samples / nullif(study_samples, 0) AS coverage
FROM (
    SELECT stage_meta_id, cancer_study_identifier, stable_id,
        count(DISTINCT nullif(sample_id, '')) AS file_samples,
        (SELECT count(*) FROM sample_ids s WHERE s.study = r.study AND s.since <= r.turn)
            AS study_samples,
        count(DISTINCT sample_id) FILTER (since <= turn) AS shared_samples
    FROM live_molecular_rows r
    GROUP BY stage_meta_id, cancer_study_identifier, stable_id, study, turn
)
