WITH
-- include staging/uploaded_files
,
-- include analysis/valid_segments
SELECT meta_path, sample_id, sum(loc_end - loc_start + 1)::BIGINT AS measured_bases,
    coalesce(sum(loc_end - loc_start + 1) FILTER (abs(seg_mean) >= 2e-1), 0)::BIGINT
        AS altered_bases,
    altered_bases / measured_bases AS fraction_altered
FROM segments GROUP BY 1, 2
