WITH
-- include staging/uploaded_files
SELECT meta_path, texts['chromosome'] AS chromosome, unsigned['peak_start'] AS peak_start,
    unsigned['peak_end'] AS peak_end, texts['genes_in_region'] AS genes_in_region,
    floats['amp'] AS amp, doubles['q_value'] AS q_value
FROM records WHERE staging_table = 'gistic'
