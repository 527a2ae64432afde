segments AS (
    SELECT DISTINCT meta_path, folder, texts['id'] AS sample_id, texts['chrom'] AS chrom,
        unsigned['loc_start'] AS loc_start, unsigned['loc_end'] AS loc_end,
        doubles['seg_mean'] AS seg_mean
    FROM records
    WHERE staging_table = 'cna_segments' AND sample_id IS NOT NULL AND chrom IS NOT NULL
        AND loc_start <= loc_end AND seg_mean IS NOT NULL
)
