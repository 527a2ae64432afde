SELECT change_set_id, arg_max(status, (logged_at, place)) AS status, max(logged_at) AS updated_at,
    min(logged_at) AS first_seen_at,
    count(DISTINCT logged_at) FILTER (place = 5) AS publish_attempts
FROM (
    SELECT *, list_position(['STARTED_STAGING', 'FINISHED_STAGING', 'STARTED_VALIDATION',
        'FINISHED_VALIDATION', 'STARTED_PUBLISHING', 'FINISHED_PUBLISHING'], status) AS place
    FROM change_set_log
)
WHERE place > 0 GROUP BY change_set_id
