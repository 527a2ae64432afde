WITH
-- include plans/imported_roster
SELECT change_set_id, cancer_study_identifier, patient_stable_id, sample_stable_id, sample_type,
    sample_key AS sample_id, texts['chrom'] AS chrom, unsigned['loc_start'] AS loc_start,
    unsigned['loc_end'] AS loc_end, TRY_CAST(wholes['num_mark'] AS INTEGER) AS num_mark,
    floats['seg_mean'] AS seg_mean
FROM live_records r
JOIN sample_names s ON s.study = r.study AND sample_stable_id = texts['id'] AND since <= turn
WHERE staging_table = 'cna_segments'
