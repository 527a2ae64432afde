SELECT to_timestamp(floor(epoch(finished_at) / 86400) * 86400) AS day_start,
    count(DISTINCT change_set_id) AS change_sets, count(DISTINCT stage_meta_id) AS descriptors,
    count(hugo_symbol) AS maf_rows
FROM (
    SELECT change_set_id, min(logged_at) AS finished_at
    FROM change_set_log WHERE status = 'FINISHED_STAGING' GROUP BY ALL
)
LEFT JOIN staged_meta USING (change_set_id)
LEFT JOIN staged_maf USING (stage_meta_id)
GROUP BY ALL
