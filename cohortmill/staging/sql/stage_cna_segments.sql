WITH
-- include staging/uploaded_files
SELECT meta_path, texts['id'] AS sample_id, texts['chrom'] AS chrom,
    unsigned['loc_start'] AS loc_start, unsigned['loc_end'] AS loc_end,
    TRY_CAST(wholes['num_mark'] AS INTEGER) AS num_mark, floats['seg_mean'] AS seg_mean
FROM records WHERE staging_table = 'cna_segments'
