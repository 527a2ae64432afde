WITH
-- include plans/imported_roster
, events AS (
    SELECT *, row_number() OVER (ORDER BY turn, patient_key, start_date NULLS FIRST,
        stop_date NULLS FIRST, event_type NULLS FIRST, attributes) AS clinical_event_id
    FROM (
        SELECT r.*, patient_key, patient_id, wholes['start_date'] AS start_date,
            wholes['stop_date'] AS stop_date, texts['event_type'] AS event_type,
            list_sort(list_filter(map_entries(texts), lambda e: e.value IS NOT NULL
                AND e.key NOT IN ('patient_id', 'start_date', 'stop_date', 'event_type')))
                AS attributes
        FROM live_records r
        JOIN patients p ON p.study = r.study AND patient_id = texts['patient_id'] AND since <= turn
        WHERE staging_table = 'timeline'
    )
)
SELECT change_set_id, cancer_study_identifier, patient_id AS patient_stable_id, clinical_event_id,
    start_date, stop_date, event_type, entry.key AS attr_id, entry.value AS attr_value
FROM (SELECT *, unnest(if(len(attributes) = 0, [NULL], attributes)) AS entry FROM events)
