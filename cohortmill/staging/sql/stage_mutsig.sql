WITH
-- include staging/uploaded_files
SELECT meta_path, unsigned['rank'] AS gene_rank, texts['gene'] AS gene, unsigned['n'] AS n,
    unsigned['n_total'] AS n_total, doubles['p'] AS p, doubles['q'] AS q
FROM records WHERE staging_table = 'mutsig'
