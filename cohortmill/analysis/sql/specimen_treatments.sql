WITH
-- include staging/uploaded_files
, timeline AS (
    SELECT folder, texts['patient_id'] AS patient_id, texts['sample_id'] AS sample_id,
        texts['event_type'] AS event_type, texts['agent'] AS agent, wholes['start_date']
            AS first_day,
        if(wholes['stop_date'] >= first_day, wholes['stop_date'], first_day) AS last_day
    FROM records WHERE staging_table = 'timeline' AND patient_id IS NOT NULL
        AND first_day IS NOT NULL
),
specimens AS (
    SELECT DISTINCT folder, patient_id, sample_id, first_day AS specimen_day
    FROM timeline WHERE event_type = 'SPECIMEN' AND sample_id IS NOT NULL
),
treatments AS (
    SELECT DISTINCT folder, patient_id, first_day, last_day, agent
    FROM timeline WHERE event_type = 'TREATMENT'
)
SELECT folder, patient_id, sample_id, specimen_day,
    count(*) FILTER (last_day < specimen_day) AS prior_treatments,
    count(*) FILTER (specimen_day BETWEEN first_day AND last_day) AS ongoing_treatments,
    specimen_day - max(last_day) FILTER (last_day < specimen_day) AS days_since_treatment
FROM specimens LEFT JOIN treatments USING (folder, patient_id) GROUP BY 1, 2, 3, 4
