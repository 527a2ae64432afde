WITH starts AS (
    SELECT change_set_id, substr(status, 9) AS step, min(logged_at) AS started_at
    FROM change_set_log
    WHERE status IN ('STARTED_STAGING', 'STARTED_VALIDATION', 'STARTED_PUBLISHING') GROUP BY ALL
),
steps AS (
    SELECT *, (SELECT min(logged_at) FROM change_set_log
        WHERE change_set_id = s.change_set_id AND status = 'FINISHED_' || step
            AND logged_at >= started_at) AS finished_at
    FROM starts s
)
SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    coalesce(finished_at, (SELECT max(logged_at) FROM change_set_log))
        > started_at + INTERVAL 30 MINUTE AS is_overdue
FROM steps
