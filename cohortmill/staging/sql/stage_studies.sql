WITH
-- include staging/uploaded_files
SELECT upload AS change_set_id, staging_table, 'FINISHED_STAGING' AS status, count(*) AS row_count
FROM stored_rows GROUP BY ALL
UNION
SELECT upload, '', 'STARTED_STAGING', 0 FROM routed WHERE outcome != 'ok'
